"""Merging new quotes, provider revisions and downloaded histories into stored quotes."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from closebell.functions.dates import month_number
from closebell.functions.numbers import nan_to_null
from closebell.market.quotes import QUOTE_KEY, has_null_key
from closebell.operators.duplicates import first_per_key, last_per_key
from closebell.operators.joins import skew_join
from closebell.sources.keyed_table import KeyedTable
from closebell.workspace import (
    broadcast_if_within_limit,
    materialize_with_metrics,
    materialize_as_table,
    total_bytes,
)

_BASE_REVISION_ID = -(2**63)


def first_quotes_table(
    spark: SparkSession, folder: str, filed_under: str = "month date"
) -> KeyedTable:
    """Return a daily quotes table that keeps the row with the lowest ``src_seq`` for each key.

    Args:
        filed_under: DDL for additional key columns derived from the date and ticker. The first must be a date.
    """
    schema = f"{filed_under}, date date, ticker string, src_seq long, close double, volume long"
    keys = [*StructType.fromDDL(filed_under).names, *QUOTE_KEY]
    period = month_number(F.col(keys[0]))
    return KeyedTable(
        spark,
        folder,
        schema,
        keys,
        combine=lambda df: first_per_key(df, keys),
        period=period,
    )


def revised_quotes_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Return a quotes table that tracks each row's revision. Only a higher revision overwrites a stored one.

    A ``withdrawn`` quote is kept as a tombstone, so a late-arriving older revision cannot restore it.
    """
    schema = "ticker string, date date, close double, volume long, revision_id long, withdrawn boolean"
    return KeyedTable(
        spark,
        folder,
        schema,
        QUOTE_KEY,
        combine=_keep_highest_revision,
        period=month_number(F.col("date")),
    )


def backfilled_quotes_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Return a quotes table that tracks each row's ``origin``: ``stored``, ``inserted`` or ``repaired``."""
    schema = "ticker string, date date, close double, volume double, origin string"
    return KeyedTable(spark, folder, schema, QUOTE_KEY, period=F.year("date"))


def with_initial_revision(rows: DataFrame) -> DataFrame:
    """Initialize the revision tracking columns, setting ``revision_id`` to null and ``withdrawn`` to false."""
    return rows.withColumns(
        {"revision_id": F.lit(None).cast("long"), "withdrawn": F.lit(False)}
    )


def filter_active(rows: DataFrame) -> DataFrame:
    """Filter out tombstones and drop the ``withdrawn`` flag."""
    return rows.filter(~F.col("withdrawn")).drop("withdrawn")


def malformed_revision_reason() -> Column:
    """Return the reason a change feed row is malformed, or null if it is well formed."""
    is_valid_change_type = (
        F.col("change_type").isin("upsert", "delete").eqNullSafe(True)
    )
    return F.when(has_null_key(), "missing_key").when(
        ~is_valid_change_type, "unknown_change"
    )


def validate_revisions(
    revisions: DataFrame, listed_tickers: DataFrame, start: date
) -> DataFrame:
    """Add a rejection ``reason`` to each revision, or null if it is valid for this market."""
    listed_flags = listed_tickers.withColumn("is_listed", F.lit(True))
    joined = skew_join(revisions, listed_flags, "ticker", "revision_id", "left")
    out_of_scope = F.when(F.col("date") < start, "before_start").when(
        F.col("is_listed").isNull(), "unlisted_ticker"
    )
    return joined.withColumn(
        "reason", F.coalesce(malformed_revision_reason(), out_of_scope)
    ).drop("is_listed")


def get_latest_revisions(revisions: DataFrame) -> DataFrame:
    """Return the highest revision per quote, regardless of arrival order, in the `revised_quotes_table` schema.

    ``revisions`` must contain only valid revisions.
    """
    changes = revisions.select(
        "ticker",
        "date",
        nan_to_null(F.col("close")).alias("close"),
        "volume",
        "revision_id",
        (F.col("change_type") == "delete").alias("withdrawn"),
    )
    return _keep_highest_revision(changes)


def merge_revisions(
    table: KeyedTable, revisions: DataFrame, version: int | None = None
) -> None:
    """Merge one batch of valid revisions into a `revised_quotes_table`."""
    table.upsert(get_latest_revisions(revisions), version)


def find_unapplied_revisions(table: KeyedTable, revisions: DataFrame) -> DataFrame:
    """Return the rows of `get_latest_revisions` that are new to the table or supersede its stored revision.

    ``was_standing`` is true if the table has an active row for that quote.
    """
    unapplied = with_stored_row(
        get_latest_revisions(revisions), table, ["revision_id", "withdrawn"]
    ).filter(_supersedes_stored())
    was_active = F.col("stored.withdrawn").eqNullSafe(False)
    return materialize_as_table(
        unapplied.withColumn("was_standing", was_active).drop("stored")
    )


def find_superseding_revisions(table: KeyedTable, revisions: DataFrame) -> DataFrame:
    """Return `find_unapplied_revisions` without ``was_standing``, joining only stored rows that have a revision."""
    latest = with_stored_row(
        get_latest_revisions(revisions),
        table,
        ["revision_id"],
        among="revision_id IS NOT NULL",
    )
    return materialize_as_table(latest.filter(_supersedes_stored()).drop("stored"))


def backfill(table: KeyedTable, downloaded: DataFrame) -> None:
    """Upsert downloaded closes missing from a `backfilled_quotes_table`. Non-null closes are never overwritten."""
    missing = with_stored_row(downloaded, table, ["close"]).filter(
        F.col("stored.close").isNull()
    )
    table.upsert(
        missing.withColumn(
            "origin", F.when(F.col("stored").isNull(), "inserted").otherwise("repaired")
        )
    )


def with_stored_row(
    rows: DataFrame, table: KeyedTable, columns: Sequence[str], among: str = "true"
) -> DataFrame:
    """Add a ``stored`` struct with ``columns`` from the matching table row, or null if there is no match.

    ``rows`` must be unique per date and ticker. Only the table periods they fall in are read, and if their keys are
    small enough to broadcast, only matching stored rows are shuffled. The SQL predicate ``among`` filters stored rows.
    """
    n_bytes = total_bytes(rows.select(*QUOTE_KEY))
    rows, metrics = materialize_with_metrics(
        rows, n_bytes=n_bytes, periods=F.collect_set(table.period)
    )
    keys = broadcast_if_within_limit(rows.select(*QUOTE_KEY), metrics["n_bytes"])
    stored = table.lookup(keys, metrics["periods"]).filter(among)
    return rows.join(
        stored.select(*QUOTE_KEY, F.struct(*columns).alias("stored")),
        list(QUOTE_KEY),
        "left",
    )


def _supersedes_stored() -> Column:
    stored_revision_id = F.col("stored.revision_id")
    return stored_revision_id.isNull() | (F.col("revision_id") > stored_revision_id)


def _keep_highest_revision(rows: DataFrame) -> DataFrame:
    return last_per_key(
        rows, QUOTE_KEY, F.coalesce("revision_id", F.lit(_BASE_REVISION_ID))
    )
