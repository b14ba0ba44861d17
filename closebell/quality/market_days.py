"""Gap detection and forward filling of each ticker's history against the market calendar.

A market day has both a benchmark rate and a valid close for at least one ticker. Market days are numbered sequentially,
so gaps are found by subtracting indices, which avoids a cross join of tickers and days.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from closebell.market.quotes import ticker_date_window
from closebell.operators.joins import join_calendar


def build_market_calendar(closes: DataFrame, rates: DataFrame) -> DataFrame:
    """Return each quoted date with ``is_open`` and the running count of market days ``before`` and ``through`` it."""
    rate_days = rates.select("date", F.lit(True).alias("has_rate")).distinct()
    dates = join_calendar(closes.select("date").distinct(), rate_days, "date", "left")
    is_open = F.col("has_rate").isNotNull()
    running_count = F.count_if(is_open).over(Window.orderBy("date"))
    return dates.select(
        "date",
        is_open.alias("is_open"),
        (running_count - is_open.cast("long")).alias("before"),
        running_count.alias("through"),
    )


def find_quote_gaps(closes: DataFrame, rates: DataFrame) -> DataFrame:
    """Return each range of missing market days between two consecutive valid closes of a ticker."""
    calendar = build_market_calendar(closes, rates)
    intervals = join_calendar(closes, calendar, "date").select(
        "ticker",
        (F.col("through") + 1).alias("first_day"),
        F.lead("before").over(ticker_date_window()).alias("last_day"),
        F.col("close").alias("close_before"),
        F.lead("close").over(ticker_date_window()).alias("close_after"),
    )
    gaps = intervals.withColumn(
        "n_days", F.col("last_day") - F.col("first_day") + 1
    ).filter(F.col("n_days") > 0)
    dated_gaps = _with_date(
        _with_date(gaps, calendar, "first_day", "gap_start"),
        calendar,
        "last_day",
        "gap_end",
    )
    return dated_gaps.select(
        "ticker", "gap_start", "gap_end", "n_days", "close_before", "close_after"
    )


def forward_fill_closes(closes: DataFrame, rates: DataFrame) -> DataFrame:
    """Forward-fill each ticker's close across every market day from its first close to its last."""
    calendar = build_market_calendar(closes, rates)
    intervals = join_calendar(closes, calendar, "date").select(
        "ticker",
        "close",
        F.col("date").alias("quote_date"),
        (F.col("before") + 1).alias("first_day"),
        F.coalesce(F.lead("before").over(ticker_date_window()), "through").alias(
            "last_day"
        ),
    )
    non_empty_intervals = intervals.filter(F.col("first_day") <= F.col("last_day"))
    days = non_empty_intervals.withColumn(
        "market_day", F.explode(F.sequence("first_day", "last_day"))
    )
    is_filled = (F.col("quote_date") < F.col("date")).alias("is_filled")
    return _with_date(days, calendar, "market_day", "date").select(
        "ticker", "date", "close", "quote_date", is_filled
    )


def _with_date(
    df: DataFrame, calendar: DataFrame, index_col: str, date_col: str
) -> DataFrame:
    """Look up the date of the market day index in ``index_col`` and add it as ``date_col``."""
    open_days = calendar.filter("is_open").select(
        F.col("through").alias(index_col), F.col("date").alias(date_col)
    )
    return join_calendar(df, open_days, index_col)
