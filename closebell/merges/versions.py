"""Quote version history (SCD Type 2): each value of a quote and the interval in which it was current."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from closebell.functions.numbers import nan_to_null
from closebell.market.quotes import QUOTE_KEY

_N_SALTS = 256


def quote_versions(downloads: DataFrame, revisions: DataFrame) -> DataFrame:
    """Return one row per maximal interval in which raw quotes and valid revisions left a quote unchanged.

    A version is valid over ``[known_from, known_to)``, with a null ``known_to`` while it is current. Events with the
    same timestamp apply together. A withdrawal closes a version, and a reinstatement opens a new one even if the
    values are the same.

    An event that is already superseded on arrival within a subset of its quote's events is also superseded in the
    full set. To limit skew, such events are first dropped within salted partitions, so a frequently downloaded quote
    is reduced to a few rows before the per-key window.
    """
    salted = _build_quote_events(downloads, revisions).withColumn(
        "salt", F.pmod(F.xxhash64("authority"), F.lit(_N_SALTS))
    )
    effective_events = _filter_effective_events(
        _filter_effective_events(salted, *QUOTE_KEY, "salt"), *QUOTE_KEY
    )

    quote_window = Window.partitionBy(*QUOTE_KEY).orderBy("known_from")
    changes = effective_events.withColumn(
        "before", F.lag("quote").over(quote_window)
    ).filter(~F.equal_null("quote", "before"))
    intervals = changes.withColumn(
        "known_to", F.lead("known_from").over(quote_window)
    ).filter(F.isnotnull("quote"))
    version_no = F.row_number().over(quote_window).cast("long").alias("version_no")
    return intervals.select(
        "ticker", "date", version_no, "quote.*", "known_from", "known_to"
    )


def get_quotes_as_of(versions: DataFrame, as_of: datetime) -> DataFrame:
    """Return a point-in-time snapshot of a `quote_versions` table, with ``as_of`` in the feeds' local time."""
    as_of_ts = F.lit(as_of.isoformat()).cast("timestamp_ntz")
    is_known = (F.col("known_from") <= as_of_ts) & (
        F.isnull("known_to") | (F.col("known_to") > as_of_ts)
    )
    return versions.filter(is_known).select("ticker", "date", "close", "volume")


def _build_quote_events(downloads: DataFrame, revisions: DataFrame) -> DataFrame:
    """Union downloads and revisions into events with a ``quote`` (null if withdrawn) and a ``known_from`` time.

    ``authority`` defines precedence: revisions over downloads, then the highest revision ID or the first download.
    """
    quote = F.struct(nan_to_null(F.col("close")).alias("close"), "volume")

    def to_events(
        df: DataFrame, time_col: str, is_revision: bool, priority: Column, value: Column
    ) -> DataFrame:
        precedence = F.struct(
            F.lit(is_revision).alias("is_revision"), priority.alias("number")
        ).alias("authority")
        return df.select(
            *QUOTE_KEY,
            F.col(time_col).alias("known_from"),
            precedence,
            value.alias("quote")
        )

    distinct_revisions = revisions.distinct()
    revised_quote = F.when(F.col("change_type") == "upsert", quote)
    download_events = to_events(
        downloads, "fetched_at", False, F.bitwise_not("src_seq"), quote
    )
    return download_events.unionByName(
        to_events(
            distinct_revisions, "received_at", True, F.col("revision_id"), revised_quote
        )
    )


def _filter_effective_events(events: DataFrame, *partition_cols: str) -> DataFrame:
    event_window = Window.partitionBy(*partition_cols).orderBy(
        "known_from", F.desc("authority")
    )
    max_prior_precedence = F.max("authority").over(
        event_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        events.withColumn("rival", max_prior_precedence)
        .filter("rival IS NULL OR authority > rival")
        .drop("rival")
    )
