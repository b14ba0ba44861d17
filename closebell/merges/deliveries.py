"""Batching of a backlog into separate commits, so that a failure loses only the current batch."""

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def split_by_arrival(
    df: DataFrame, arrival_column: str, n_batches: int
) -> Iterator[DataFrame]:
    """Yield batches covering equal intervals of the non-null timestamp ``arrival_column``, earliest first."""
    epoch_seconds = F.timestamp_diff(
        "SECOND", F.lit("1970-01-01").cast("timestamp_ntz"), F.col(arrival_column)
    )
    min_seconds, max_seconds = df.agg(
        F.min(epoch_seconds), F.max(epoch_seconds)
    ).first()
    if min_seconds is None:
        return
    interval = (max_seconds - min_seconds) // n_batches + 1
    for start in range(min_seconds, max_seconds + 1, interval):
        yield df.filter(epoch_seconds.between(start, start + interval - 1))
