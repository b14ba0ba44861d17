"""Per-asset multivariate anomaly detection on daily return, price range and volume."""

from itertools import combinations, combinations_with_replacement

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from closebell.analytics.income import interval_growth_factor, with_corporate_actions
from closebell.functions.numbers import finite_or_null, is_positive_finite
from closebell.market.quotes import ticker_date_window

SIGNALS = ("return", "range", "volume")

# Median and mean absolute deviations of a normal distribution, in standard deviations.
_NORMAL_MEDIAN_DEVIATION = 0.6745
_NORMAL_MEAN_DEVIATION = 0.7979

_SMALLEST_SCALE = 1e-6
_MAX_INLIER_Z = 3.0

# Shrink correlations toward zero as if this many uncorrelated days were added. This only matters for short histories.
_SHRINKAGE_DAYS = 10


def compute_trading_signals(
    bars: DataFrame, dividends: DataFrame, splits: DataFrame
) -> DataFrame:
    """Compute daily total return, price range and volume on a roughly symmetric scale, with null for invalid values.

    All three are log-transformed, and the non-negative log range is also square-root transformed.
    Signals are adjusted for dividends and splits, so that a corporate action doesn't look like a crash or a surge.
    """
    bars_with_actions = with_corporate_actions(
        bars.select("ticker", "date", "high", "low", "close", "volume"),
        dividends,
        splits,
    )
    high = F.col("high")
    low = F.col("low")
    volume = F.col("volume")
    split_adjusted_volume = F.try_divide(
        volume, F.product("split_ratio").over(ticker_date_window())
    )
    signals = {
        "return": F.log(interval_growth_factor()),
        "range": F.when(
            is_positive_finite(low) & (high >= low),
            F.sqrt(F.log(F.try_divide(high, low))),
        ),
        "volume": F.when(volume >= 0, F.log1p(split_adjusted_volume)),
    }
    finite_signals = [finite_or_null(F.col(name)).alias(name) for name in SIGNALS]
    return bars_with_actions.withColumns(signals).select(
        "ticker", "date", *finite_signals
    )


def score_days(
    signals: DataFrame, threshold: float = 8.0, min_days: int = 20
) -> DataFrame:
    """Score each day by its Mahalanobis distance from the ticker's baseline.

    Location and scale are median-based and correlations use inliers only, so anomalies don't distort the baseline.
    The ``score`` also detects unusual combinations, such as a wide range on low volume. Signals that are null or
    have fewer than ``min_days`` observations are excluded. ``main_signal`` has the largest absolute z-score.
    ``is_unusual`` flags scores above ``threshold``, whose default is high because market data is fat-tailed.
    """
    z_scores = {name: F.col(f"{name}_z") for name in SIGNALS}
    has_signal = F.coalesce(*z_scores.values()).isNotNull()
    magnitudes = [
        F.when(
            value.isNotNull(),
            F.struct(F.abs(value).alias("size"), F.lit(name).alias("name")),
        )
        for name, value in z_scores.items()
    ]
    scored = _with_correlations(_standardise(signals, min_days)).withColumn(
        "score", F.when(has_signal, _mahalanobis_distance())
    )
    return scored.select(
        "ticker",
        "date",
        *z_scores.values(),
        "score",
        (F.col("score") > threshold).alias("is_unusual"),
        F.greatest(*magnitudes)["name"].alias("main_signal"),
    )


def _standardise(signals: DataFrame, min_days: int) -> DataFrame:
    """Convert each signal to a robust z-score around its ticker's median."""
    ticker_window = Window.partitionBy("ticker")
    centred = signals.withColumns(
        {name: F.col(name) - F.median(name).over(ticker_window) for name in SIGNALS}
    )
    scale_stats = {}
    for name in SIGNALS:
        scale_stats[f"{name}_days"] = F.count(name).over(ticker_window)
        scale_stats[f"{name}_median"] = (
            F.median(F.abs(name)).over(ticker_window) / _NORMAL_MEDIAN_DEVIATION
        )
        scale_stats[f"{name}_mean"] = (
            F.avg(F.abs(name)).over(ticker_window) / _NORMAL_MEAN_DEVIATION
        )

    def z_score(name: str) -> Column:
        # A thinly traded asset is flat on most days, so its median absolute deviation is 0. Fall back to the mean.
        median_scale = F.col(f"{name}_median")
        scale = F.when(median_scale > _SMALLEST_SCALE, median_scale).otherwise(
            F.greatest(f"{name}_mean", F.lit(_SMALLEST_SCALE))
        )
        return F.when(F.col(f"{name}_days") >= min_days, F.col(name) / scale).alias(
            f"{name}_z"
        )

    return centred.withColumns(scale_stats).select(
        "ticker", "date", *map(z_score, SIGNALS)
    )


def _with_correlations(standardised: DataFrame) -> DataFrame:
    """Add pairwise signal correlations, with shrinkage to keep the correlation matrix invertible."""
    ticker_window = Window.partitionBy("ticker")
    inliers = {
        name: F.when(F.abs(f"{name}_z") <= _MAX_INLIER_Z, F.col(f"{name}_z")).otherwise(
            0.0
        )
        for name in SIGNALS
    }
    products = {
        f"{a}_{b}": inliers[a] * inliers[b]
        for a, b in combinations_with_replacement(SIGNALS, 2)
    }
    sums = standardised.withColumns(
        {
            "n_days": F.count("*").over(ticker_window),
            **{
                name: F.sum(value).over(ticker_window)
                for name, value in products.items()
            },
        }
    )
    shrinkage_factor = F.col("n_days") / (F.col("n_days") + _SHRINKAGE_DAYS)

    def correlation(a: str, b: str) -> Column:
        sample_correlation = F.try_divide(
            F.col(f"{a}_{b}"), F.sqrt(F.col(f"{a}_{a}") * F.col(f"{b}_{b}"))
        )
        both_present = F.col(f"{a}_z").isNotNull() & F.col(f"{b}_z").isNotNull()
        return F.coalesce(
            F.when(both_present, shrinkage_factor * sample_correlation), F.lit(0.0)
        )

    return sums.withColumns(
        {f"{a}_{b}": correlation(a, b) for a, b in combinations(SIGNALS, 2)}
    )


def _mahalanobis_distance() -> Column:
    """Compute the Mahalanobis distance using the closed-form inverse of the 3x3 correlation matrix."""
    x, y, z = (F.coalesce(f"{name}_z", F.lit(0.0)) for name in SIGNALS)
    xy, xz, yz = (F.col(f"{a}_{b}") for a, b in combinations(SIGNALS, 2))
    squared_terms = (
        x * x * (1 - yz * yz) + y * y * (1 - xz * xz) + z * z * (1 - xy * xy)
    )
    cross_terms = (
        x * y * (xz * yz - xy) + x * z * (xy * yz - xz) + y * z * (xy * xz - yz)
    )
    determinant = 1 + 2 * xy * xz * yz - xy * xy - xz * xz - yz * yz
    return F.sqrt((squared_terms + 2 * cross_terms) / determinant)
