"""Year-end closes per ticker, the only data from earlier years needed to compute a year's returns."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closebell.sources.keyed_table import PERIOD_COLUMN, KeyedTable
from closebell.workspace import materialize_for_join


def year_ends_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the keyed table that stores the output of `year_ends`."""
    return KeyedTable(
        spark,
        folder,
        "ticker string, year int, date date, close double",
        ["year", "ticker"],
    )


def year_ends(closes: DataFrame, date_col: str = "date") -> DataFrame:
    """Return the last ``date`` and ``close`` for each ticker and ``year``."""
    by_ticker_year = closes.groupBy("ticker", F.year(date_col).alias("year"))
    return by_ticker_year.agg(
        F.max(date_col).alias("date"), F.max_by("close", date_col).alias("close")
    )


def find_affected_years(
    changes: DataFrame, stored_years: list[int], date_col: str = "date"
) -> tuple[DataFrame, list[int]]:
    """Find the affected years of a year-partitioned table: for each ticker, those from its earliest change onward.

    Returns the ticker-year pairs and the distinct years, in the form that `KeyedTable.lookup` expects.
    """
    years = _get_first_changed_years(changes, date_col).withColumn(
        PERIOD_COLUMN, F.explode(F.lit(stored_years).cast("array<int>"))
    )
    affected = years.filter(F.col(PERIOD_COLUMN) >= F.col("first_year")).drop(
        "first_year"
    )
    affected, metrics = materialize_for_join(
        affected, years=F.collect_set(PERIOD_COLUMN)
    )
    return affected, metrics["years"]


def get_prior_year_end_closes(
    table: KeyedTable, changes: DataFrame, date_col: str = "date"
) -> DataFrame:
    """Return each changed ticker's last year-end date and ``close`` before the year of its earliest change, if any."""
    first_years = _get_first_changed_years(changes, date_col)
    prior_year_ends = (
        table.lookup(first_years.select("ticker"))
        .join(first_years, "ticker")
        .filter("year < first_year")
    )
    return prior_year_ends.groupBy("ticker").agg(
        F.max("date").alias(date_col), F.max_by("close", "date").alias("close")
    )


def _get_first_changed_years(changes: DataFrame, date_col: str) -> DataFrame:
    return changes.groupBy("ticker").agg(F.year(F.min(date_col)).alias("first_year"))
