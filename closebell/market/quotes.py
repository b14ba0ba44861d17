"""Daily quotes and returns.

Raw quotes are skewed because a ticker's history may be downloaded many times. Hot tickers are deduplicated to one row
per day before any grouping by ticker alone. After deduplication, rows per ticker are bounded by the number of days.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from closebell.functions.dates import month_start
from closebell.functions.numbers import is_finite, is_positive_finite, nan_to_null
from closebell.operators.duplicates import first_per_key, last_per_key
from closebell.operators.joins import is_hot_key, repartition_known_keys
from closebell.operators.partitioning import spread, estimate_task_count

QUOTE_KEY = ("date", "ticker")
BAR_PRICES = ("open", "high", "low", "close")


def ticker_date_window() -> WindowSpec:
    """Return a window partitioned by ticker and ordered by ascending date."""
    return Window.partitionBy("ticker").orderBy("date")


def has_null_key() -> Column:
    """Return a condition that is true when the date or ticker is null."""
    return F.col("date").isNull() | F.col("ticker").isNull()


def filter_from_date(df: DataFrame, start: date) -> DataFrame:
    """Keep rows with a non-null ticker and a date on or after ``start``."""
    return df.filter(F.col("ticker").isNotNull() & (F.col("date") >= start))


def replace_nan_with_null(
    bars: DataFrame, price_columns: Sequence[str] = BAR_PRICES
) -> DataFrame:
    """Replace NaN with null in the given price columns."""
    return bars.withColumns({name: nan_to_null(F.col(name)) for name in price_columns})


def select_quotes(
    quotes_raw: DataFrame, start: date, price_columns: Sequence[str] = ("close",)
) -> DataFrame:
    """Select quotes on or after ``start`` with the given price columns, including duplicates. NaN becomes null."""
    return replace_nan_with_null(
        filter_from_date(quotes_raw, start), price_columns
    ).select("src_seq", "date", "ticker", *price_columns, "volume")


def filter_daily_to_listed(
    daily_rows: DataFrame, listed_tickers: DataFrame
) -> DataFrame:
    """Filter rows that are already unique per ticker and day to listed tickers.

    If the ticker list is small enough to broadcast, Catalyst pushes this filter down to the scan. Otherwise
    the join has no hot key, and downstream windows reuse its shuffle by ticker.
    """
    return daily_rows.join(listed_tickers, "ticker", "left_semi")


def deduplicate_quotes(quotes: DataFrame, listed_tickers: DataFrame) -> DataFrame:
    """Keep the first quote to arrive for each listed ticker and day, even if a later one is more complete.

    A large feed is shuffled once by ticker into partitions of bounded size, and sorted once. Downstream windows
    reuse that shuffle and sort, so each task holds only one copy of its rows.
    """
    n_tasks = estimate_task_count(quotes)
    if not n_tasks:
        return filter_daily_to_listed(first_per_key(quotes, QUOTE_KEY), listed_tickers)
    partitioned = repartition_known_keys(
        deduplicate_hot_tickers(quotes, n_tasks), listed_tickers, "ticker", n_tasks
    )
    key_window = Window.partitionBy("ticker", "date").orderBy(
        F.asc_nulls_last("src_seq")
    )
    return (
        partitioned.withColumn("_place", F.row_number().over(key_window))
        .filter(F.col("_place") == 1)
        .drop("_place")
    )


def deduplicate_hot_tickers(quotes: DataFrame, n_tasks: int) -> DataFrame:
    """Keep the first quote per day for hot tickers, leaving other tickers unchanged.

    A ticker is hot if its rows alone would fill one of ``n_tasks`` partitions.
    """
    is_hot = is_hot_key(quotes, "ticker", n_tasks)
    return quotes.filter(~is_hot).unionByName(
        first_per_key(quotes.filter(is_hot), QUOTE_KEY)
    )


def downloaded_closes(
    history: DataFrame, listed_tickers: DataFrame, start: date
) -> DataFrame:
    """Return one non-null close per listed ticker and day, preferring the last history file, then the first line."""
    with_close = filter_from_date(history, start).filter(F.col("close").isNotNull())
    deduplicated = last_per_key(
        with_close, QUOTE_KEY, F.struct("file_id", -F.col("line_no"))
    )
    return filter_daily_to_listed(deduplicated, listed_tickers).select(
        "ticker", "date", "close", "volume"
    )


def filter_valid_closes(quotes: DataFrame) -> DataFrame:
    """Keep quotes with a positive, finite close."""
    return quotes.filter(is_positive_finite(F.col("close")))


def traded(quotes: DataFrame) -> DataFrame:
    """Keep quotes with a valid close and positive volume, and add ``traded_value``."""
    return (
        filter_valid_closes(quotes)
        .filter(F.col("volume") > 0)
        .withColumn("traded_value", F.col("close") * F.col("volume"))
    )


def compute_daily_returns(quotes: DataFrame) -> DataFrame:
    """Add ``prev_close`` and ``daily_return`` to daily quotes, keeping only rows with a finite return.

    ``prev_close`` comes from the ticker's previous row, regardless of any gap in dates. A null close therefore
    invalidates the return for both that row and the next.
    """
    return (
        quotes.withColumn("prev_close", F.lag("close").over(ticker_date_window()))
        .withColumn("daily_return", F.try_divide("close", "prev_close") - 1)
        .filter(is_finite(F.col("daily_return")))
    )


def get_month_end_closes(closes: DataFrame) -> DataFrame:
    """Return the ``date`` and ``close`` of each ticker's last quote in each ``month``."""
    by_month = closes.groupBy("ticker", month_start(F.col("date")).alias("month"))
    return by_month.agg(
        F.max("date").alias("date"), F.max_by("close", "date").alias("close")
    )
