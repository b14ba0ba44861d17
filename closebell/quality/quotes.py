"""Quote quality checks: invalid bars, stale prices, outliers and source reconciliation."""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from closebell.functions.dates import is_weekend
from closebell.functions.numbers import (
    finite_or_null,
    is_finite,
    is_positive_finite,
    nan_to_null,
)
from closebell.market.quotes import BAR_PRICES, ticker_date_window, has_null_key

_DEVIATION_EPSILON = 1e-12


def bar_rules() -> dict[str, Column]:
    """Map each rule name to the condition under which a raw bar violates it. NaN is treated as null."""
    open_price, high, low, close = prices = [
        nan_to_null(F.col(name)) for name in BAR_PRICES
    ]
    return {
        "missing_key": has_null_key(),
        "weekend": is_weekend(F.col("date")),
        "missing_close": close.isNull(),
        "bad_price": reduce(
            operator.or_, (~is_positive_finite(price) for price in prices)
        ),
        "out_of_range": (F.least(open_price, high, close) < low)
        | (F.greatest(open_price, close) > high),
        "negative_volume": F.col("volume") < 0,
    }


def with_rule_violations(quotes_raw: DataFrame) -> DataFrame:
    """Add ``broken_rules``, the names of the `bar_rules` that a row violates, or null if the row is valid."""
    rule_names = F.concat_ws(
        ",", *(F.when(is_violated, name) for name, is_violated in bar_rules().items())
    )
    return quotes_raw.withColumn(
        "broken_rules", F.split(F.nullif(rule_names, F.lit("")), ",")
    )


def find_stale_runs(quotes: DataFrame, min_rows: int = 5) -> DataFrame:
    """Find runs of daily quotes with the same finite close. Missing dates don't end a run; a missing close does.

    Run statistics are computed on the last row as differences of running totals, so no per-run state is needed.
    """
    close = F.col("close")
    volume = F.greatest("volume", F.lit(0)).cast("decimal(19,0)")
    running_window = ticker_date_window().rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    is_start, is_end = (
        ~close.eqNullSafe(offset_fn(close).over(ticker_date_window()))
        for offset_fn in (F.lag, F.lead)
    )
    is_too_short = F.col("opens") & F.col("ends") & F.lit(min_rows > 1)
    start_row = F.struct(
        "date", "close", "place", (F.col("traded") - volume).alias("traded_before")
    )
    runs = (
        quotes.withColumns({"opens": is_start, "ends": is_end})
        .filter(is_finite(close) & ~is_too_short)
        .withColumns(
            {
                "place": F.count("*").over(running_window),
                "traded": F.sum(volume).over(running_window),
            }
        )
        .withColumn(
            "opening",
            F.last(F.when(F.col("opens"), start_row), ignorenulls=True).over(
                running_window
            ),
        )
        .filter("ends")
        .select(
            "ticker",
            F.col("opening.date").alias("run_start"),
            F.col("date").alias("run_end"),
            (F.col("place") - F.col("opening.place") + 1).alias("n_rows"),
            F.col("opening.close").alias("close"),
            (F.col("traded") - F.col("opening.traded_before"))
            .cast("long")
            .alias("total_volume"),
        )
    )
    return runs.filter(F.col("n_rows") >= min_rows)


def find_return_outliers(
    returns: DataFrame, limit: float = 10, min_returns: int = 20
) -> DataFrame:
    """Find daily returns more than ``limit`` median absolute deviations from their ticker's exact median."""
    ticker_window = Window.partitionBy("ticker")
    deviation = F.col("daily_return") - F.col("median_return")
    scored = (
        returns.withColumn("n_returns", F.count("*").over(ticker_window))
        .withColumn("median_return", F.median("daily_return").over(ticker_window))
        .withColumn("mad", F.median(F.abs(deviation)).over(ticker_window))
        .filter(
            (F.col("n_returns") >= min_returns) & (F.col("mad") >= _DEVIATION_EPSILON)
        )
        .withColumn("score", F.try_divide(deviation, "mad"))
    )
    abs_score = F.abs("score")
    # Rounding is slow, so short-circuit on the cheap comparison first.
    outliers = scored.filter((abs_score > limit - 1) & (F.round(abs_score, 6) > limit))
    return outliers.select(
        "ticker", "date", "daily_return", "median_return", "mad", "score"
    )


def find_price_spikes(closes: DataFrame, factor: float = 3.0) -> DataFrame:
    """Find closes at least ``factor`` times higher, or lower, than both the previous and the next close.

    A split or a crash shifts the price persistently, so an isolated spike indicates a bad tick. ``suggested_close`` is
    the geometric mean of the two adjacent closes.
    """
    close = F.col("close")
    adjacent_cols = ("prev_close", "next_close")
    with_adjacent = closes.withColumns(
        {
            "prev_close": F.lag(close).over(ticker_date_window()),
            "next_close": F.lead(close).over(ticker_date_window()),
        }
    )
    is_spike = (close >= factor * F.greatest(*adjacent_cols)) | (
        close * factor <= F.least(*adjacent_cols)
    )
    spikes = with_adjacent.dropna(subset=adjacent_cols).filter(is_spike)
    suggested_close = F.sqrt("prev_close") * F.sqrt("next_close")
    return spikes.select(
        "ticker",
        "date",
        "close",
        *adjacent_cols,
        suggested_close.alias("suggested_close")
    )


def reconcile_closes(
    quotes: DataFrame, downloaded: DataFrame, tolerance: float = 0.005
) -> DataFrame:
    """Count, per ticker, the downloaded closes that match, differ from or are missing from the stored quotes."""
    stored = quotes.select(
        "ticker", "date", finite_or_null(F.col("close")).alias("stored_close")
    )
    difference = F.abs(F.col("close") - F.col("stored_close"))
    is_mismatch = difference > tolerance
    return (
        downloaded.join(stored, ["date", "ticker"], "left")
        .groupBy("ticker")
        .agg(
            F.count("*").alias("n_file_days"),
            F.count_if(difference.isNull()).alias("n_unstored"),
            F.count_if(~is_mismatch).alias("n_matched"),
            F.count_if(is_mismatch).alias("n_mismatched"),
            F.max(F.when(is_mismatch, difference)).alias("max_difference"),
            F.min(F.when(is_mismatch, F.col("date"))).alias("first_mismatch"),
        )
    )
