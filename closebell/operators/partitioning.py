"""Size shuffles by row count to keep memory per task bounded.

Spark sizes tasks by compressed bytes at best, and never exceeds the session's shuffle partition count. But sorts
and aggregations hold rows uncompressed, which for narrow rows takes many times as much memory.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

from closebell.workspace import get_estimated_bytes

_ROWS_PER_TASK = 500_000

# Up to this size, counting the rows isn't worth a Spark job.
_FEW_BYTES = 8 << 20


def estimate_task_count(rows: DataFrame) -> int | None:
    """Return the number of tasks to use for ``rows``, or None if the input is small enough for Spark's default.

    Triggers a count unless the estimated size is small, so pass a table scan or a cached DataFrame.
    """
    if get_estimated_bytes(rows) <= _FEW_BYTES:
        return None
    n_tasks = math.ceil(rows.count() / _ROWS_PER_TASK)
    return (
        max(n_tasks, rows.sparkSession.sparkContext.defaultParallelism)
        if n_tasks > 1
        else None
    )


def spread(rows: DataFrame, keys: Sequence[str], n_tasks: int | None) -> DataFrame:
    """Repartition by ``keys`` if ``n_tasks``, as returned by `estimate_task_count`, is set.

    Windows and aggregations on those keys then need no further shuffle.
    """
    return rows.repartition(n_tasks, *keys) if n_tasks else rows
