"""Price trend and momentum indicators. Inputs are daily quotes with a positive finite close."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from closebell.functions.dates import month_label, month_number, month_start
from closebell.functions.numbers import (
    round_for_comparison,
    factor_to_percent,
    is_positive_finite,
)
from closebell.market.quotes import ticker_date_window, get_month_end_closes
from closebell.operators.ordering import with_position
from closebell.operators.rolling import with_rolling_moments

_CROSSOVER_TOLERANCE = 1e-6


def monthly_bars(bars: DataFrame) -> DataFrame:
    """Resample daily bars to monthly bars. An invalid open, high or low falls back to that day's close."""

    def price_or_close(price_col: str) -> Column:
        return F.when(is_positive_finite(F.col(price_col)), F.col(price_col)).otherwise(
            F.col("close")
        )

    positive_volume = F.when(F.col("volume") > 0, F.col("volume"))
    monthly = bars.groupBy("ticker", month_start(F.col("date")).alias("period")).agg(
        F.count("*").alias("n_days"),
        F.min_by(price_or_close("open"), "date").alias("open"),
        F.max(price_or_close("high")).alias("high"),
        F.min(price_or_close("low")).alias("low"),
        F.max_by("close", "date").alias("close"),
        F.coalesce(F.sum(positive_volume), F.lit(0)).alias("volume"),
        (F.sum(F.col("close") * positive_volume) / F.sum(positive_volume)).alias(
            "vwap"
        ),
    )
    return monthly.withColumn("period", month_label(F.col("period")))


def trailing_returns(
    closes: DataFrame, horizons: Sequence[int] = (1, 3, 6, 12)
) -> DataFrame:
    """Compute N-month trailing returns at each month end, from the latest close at least N calendar months earlier."""

    def trailing_return(months: int) -> Column:
        base_close = F.last("close").over(
            _monthly_window().rangeBetween(Window.unboundedPreceding, -months)
        )
        return factor_to_percent(F.col("close") / base_close).alias(
            f"return_{months}m_pct"
        )

    period = month_label(F.col("month")).alias("period")
    return _numbered_month_ends(closes).select(
        "ticker", period, "close", *map(trailing_return, horizons)
    )


def momentum_deciles(closes: DataFrame, lookback: int = 6) -> DataFrame:
    """Bucket assets into monthly deciles by their prior ``lookback``-month return and compute mean returns per decile.

    Each month contains the whole market, so assets are ranked with a distributed sort instead of a window.
    """

    def lagged_close(months: int) -> Column:
        return F.first("close").over(_monthly_window().rangeBetween(-months, -months))

    signals = _numbered_month_ends(closes).select(
        "month",
        "ticker",
        (lagged_close(1) / lagged_close(lookback + 1) - 1).alias("signal"),
        (F.col("close") / lagged_close(1) - 1).alias("outcome"),
    )
    signals = signals.filter(F.col("signal").isNotNull()).withColumn(
        "level", round_for_comparison(F.col("signal"))
    )
    ranked = with_position(signals, ["level", "ticker"], per_period="month")
    decile = 1 + F.floor(10 * (F.col("position") - 1) / F.col("n_positions"))
    return ranked.groupBy(
        month_label(F.col("month")).alias("period"), decile.alias("decile")
    ).agg(
        F.count("*").alias("n_assets"),
        (100 * F.avg("signal")).alias("mean_signal_pct"),
        (100 * F.avg("outcome")).alias("mean_outcome_pct"),
    )


def moving_average_crossovers(
    closes: DataFrame, short_window: int = 20, long_window: int = 50
) -> DataFrame:
    """Return the quotes where the short moving average crosses the long moving average.

    Days where the averages are equal within tolerance are skipped, so touching without crossing produces no signal.
    """
    spread = F.col("short_average") - F.col("long_average")
    directions = (
        with_rolling_moments(
            closes, "close", ticker_date_window(), (short_window, long_window)
        )
        .withColumnsRenamed(
            {
                f"mean_{short_window}": "short_average",
                f"mean_{long_window}": "long_average",
            }
        )
        .filter(F.abs(spread) > _CROSSOVER_TOLERANCE)
        .withColumn("direction", F.when(spread > 0, "up").otherwise("down"))
    )
    crossovers = directions.withColumn(
        "turned", F.col("direction") != F.lag("direction").over(ticker_date_window())
    ).filter("turned")
    return crossovers.select(
        "ticker", "date", "direction", "close", "short_average", "long_average"
    )


def _numbered_month_ends(closes: DataFrame) -> DataFrame:
    return get_month_end_closes(closes).withColumn(
        "month_number", month_number(F.col("month"))
    )


def _monthly_window() -> WindowSpec:
    return Window.partitionBy("ticker").orderBy("month_number")
