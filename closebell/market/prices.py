"""The prices table: quotes and the benchmark rate with daily, month-to-date and year-to-date returns."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from closebell.functions.dates import calendar_parts, day_label
from closebell.functions.numbers import (
    factor_to_percent,
    percent_to_factor,
    price_ratio,
)
from closebell.market.quotes import QUOTE_KEY
from closebell.operators.joins import join_group_aggregates, salt_bitmask
from closebell.workspace import materialize_as_table

PRICE_COLUMNS = (
    "date",
    "ticker",
    "close",
    "volume",
    "daily_variation",
    "prev_close",
    "daily_factor",
    "year",
    "month",
    "day",
    "month_accumulated_variation",
    "year_accumulated_variation",
)


def build_prices(quotes: DataFrame, rates: DataFrame, benchmark: str) -> DataFrame:
    """Build the prices table from staged quotes and rates: one row per date and ticker, with string dates."""
    return format_price_table(
        with_returns(deduplicate_prices(stack(quotes, rates)), benchmark)
    )


def stack(quotes: DataFrame, rates: DataFrame) -> DataFrame:
    """Union quotes and rates, recording each row's source in ``dataset``. Missing columns are filled with null."""
    quote_rows = quotes.select(
        F.lit("quotes").alias("dataset"),
        "src_seq",
        *QUOTE_KEY,
        "close",
        F.col("volume").cast("double").alias("volume"),
    )
    rate_rows = rates.select(
        F.lit("rates").alias("dataset"), "src_seq", *QUOTE_KEY, "daily_variation"
    )
    return quote_rows.unionByName(rate_rows, allowMissingColumns=True)


def deduplicate_prices(combined: DataFrame) -> DataFrame:
    """Deduplicate the output of `stack` by date and ticker, preferring quotes to rates, then the earliest arrival."""
    return deduplicate_prices_with_counts(combined).select(
        *QUOTE_KEY, "close", "volume", "daily_variation"
    )


def deduplicate_prices_with_counts(combined: DataFrame) -> DataFrame:
    """Deduplicate as in `deduplicate_prices`, adding the per-key aggregates that `find_duplicate_prices` needs."""
    quote_seq = F.when(_is_quote(), F.col("src_seq"))
    first_quote_seq = F.min(quote_seq)
    return combined.groupBy(*QUOTE_KEY).agg(
        F.min_by("close", quote_seq).alias("close"),
        F.min_by("volume", quote_seq).alias("volume"),
        F.when(first_quote_seq.isNull(), F.min_by("daily_variation", "src_seq")).alias(
            "daily_variation"
        ),
        F.count("*").alias("n_copies"),
        first_quote_seq.isNotNull().alias("quote_is_kept"),
        F.coalesce(first_quote_seq, F.min("src_seq")).alias("kept_seq"),
        salt_bitmask("src_seq"),
    )


def find_duplicate_prices(combined: DataFrame, key_counts: DataFrame) -> DataFrame:
    """Return all rows with a duplicated date and ticker, with ``n_copies`` and a ``kept`` flag on the retained row."""
    # Duplicate keys are rare. Materializing them gives Spark their size, so it can often avoid shuffling the rows.
    duplicates = materialize_as_table(
        key_counts.filter(F.col("n_copies") > 1).drop(
            "close", "volume", "daily_variation"
        )
    )
    df = combined.drop("volume")
    is_kept = (_is_quote() == F.col("quote_is_kept")) & (
        F.col("src_seq") == F.col("kept_seq")
    )
    return join_group_aggregates(df, duplicates, QUOTE_KEY, "src_seq").select(
        *df.columns, "n_copies", is_kept.alias("kept")
    )


def flag_duplicate_prices(combined: DataFrame) -> DataFrame:
    """Add ``n_copies`` and ``kept`` as in `find_duplicate_prices`, and ``is_first``, to every row.

    ``is_first`` flags the row that `deduplicate_prices` retains. This takes a single sort and no join, but all
    rows for a key go to one task, so it is unsuitable for heavily skewed keys.
    """
    key_window = Window.partitionBy("ticker", "date").orderBy(~_is_quote(), "src_seq")
    n_copies = F.count("*").over(
        key_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    return combined.withColumns(
        {
            "n_copies": n_copies,
            "kept": F.rank().over(key_window) == 1,
            "is_first": F.row_number().over(key_window) == 1,
        }
    )


def with_returns(df: DataFrame, benchmark: str | None = None) -> DataFrame:
    """Add the calendar parts and all return columns to rows that are unique per ticker and date.

    ``daily_variation`` is ``close / prev_close - 1``, except that ``benchmark`` rows keep their input rate.
    ``daily_factor`` is ``close / prev_close``, or 1 where that is undefined, and is not used for compounding.
    A row with a null variation has null cumulative returns and is skipped when compounding later rows.
    """
    # All three windows sort by ticker, year, month and date, so they share one shuffle and one sort.
    ticker_window = Window.partitionBy("ticker").orderBy("year", "month", "date")
    year_window = Window.partitionBy("ticker", "year").orderBy("month", "date")
    month_window = Window.partitionBy("ticker", "year", "month").orderBy("date")

    ratio = price_ratio(F.col("close"), F.col("prev_close"))
    variation = F.col("daily_variation")
    daily_return = ratio - 1
    if benchmark is not None:
        daily_return = F.when(F.col("ticker") == benchmark, variation).otherwise(
            daily_return
        )
    windows = {
        "month_accumulated_variation": month_window,
        "year_accumulated_variation": year_window,
    }
    growth = {
        name: F.product(1 + variation).over(
            window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        for name, window in windows.items()
    }
    return (
        df.withColumns(calendar_parts(F.col("date")))
        .withColumn("prev_close", F.lag("close").over(ticker_window))
        .withColumns(
            {
                "daily_factor": F.coalesce(ratio, F.lit(1.0)),
                "daily_variation": daily_return,
            }
        )
        .withColumns(
            {
                name: F.when(variation.isNotNull(), factor_to_percent(growth[name]))
                for name in windows
            }
        )
    )


def format_price_table(df: DataFrame) -> DataFrame:
    """Select the prices table's columns in order, formatting the date as yyyy-MM-dd."""
    return df.withColumn("date", day_label(F.col("date"))).select(*PRICE_COLUMNS)


def with_accumulated_factors(prices: DataFrame) -> DataFrame:
    """Add the month-to-date and year-to-date returns as growth factors, where 1 means no change."""
    return prices.withColumns(
        {
            f"{period}_accumulated_factor": percent_to_factor(
                F.col(f"{period}_accumulated_variation")
            )
            for period in ("month", "year")
        }
    )


def _is_quote() -> Column:
    return F.col("dataset") == "quotes"
