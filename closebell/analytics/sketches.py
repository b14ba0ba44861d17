"""Approximate aggregations using mergeable sketches, whose size is bounded regardless of group size or skew."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebell.functions.dates import day_label, month_label, month_start, year_label
from closebell.market.registry import with_company_fields

_QUANTILES = {"p01": 0.01, "p05": 0.05, "p50": 0.5, "p95": 0.95, "p99": 0.99}

# 2^14 registers: at most 16 KB a day, for a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14


def return_quantiles(
    returns: DataFrame, registry: DataFrame, rank_error: float = 0.0002
) -> DataFrame:
    """Estimate five quantiles of daily returns per sector and month, with a rank error of at most ``rank_error``."""
    grouped = with_company_fields(returns, registry, "sector").groupBy(
        "sector", month_start(F.col("date")).alias("month")
    )
    estimates = F.percentile_approx(
        "daily_return", list(_QUANTILES.values()), math.ceil(1 / rank_error)
    )
    return grouped.agg(
        F.count("*").alias("n_returns"), estimates.alias("estimates")
    ).select(
        "sector",
        month_label(F.col("month")).alias("period"),
        "n_returns",
        *(F.col("estimates")[i].alias(name) for i, name in enumerate(_QUANTILES)),
    )


def daily_activity(quotes_raw: DataFrame) -> DataFrame:
    """Count the rows with positive volume per day and build a HyperLogLog sketch of their tickers."""
    trades = quotes_raw.dropna(subset=["date", "ticker"]).filter(F.col("volume") > 0)
    # Hash the ticker first because the sketch ignores empty strings.
    sketch = F.hll_sketch_agg(F.xxhash64("ticker"), _HLL_LG_CONFIG_K)
    return trades.groupBy("date").agg(
        F.count("*").alias("n_rows"), sketch.alias("tickers")
    )


def estimate_active_tickers(activity: DataFrame) -> DataFrame:
    """Estimate distinct tickers per day, month, year and overall (``all``) by merging `daily_activity` sketches."""
    day = F.col("date")
    labels = F.array(day_label(day), month_label(day), year_label(day), F.lit("all"))
    by_period = activity.withColumn("period", F.explode(labels)).groupBy("period")
    estimate = F.hll_sketch_estimate(F.hll_union_agg("tickers"))
    return by_period.agg(F.sum("n_rows").alias("n_rows"), estimate.alias("n_tickers"))


def heavy_hitter_tickers(quotes_raw: DataFrame, min_share: float = 0.015) -> DataFrame:
    """Return the tickers estimated to account for at least ``min_share`` of the rows fetched in a month.

    A frequent-items sketch with m counters has an error of at most 3.5/m of the row count. The sketch is sized so
    that this bound is a tenth of ``min_share``.
    """
    max_heavy_hitters = math.ceil(1 / min_share)
    n_counters = math.ceil(35 / min_share)
    top_k = F.call_function(
        "approx_top_k", F.col("ticker"), F.lit(2 * max_heavy_hitters), F.lit(n_counters)
    )
    quotes_with_ticker = quotes_raw.filter(F.col("ticker").isNotNull())
    by_month = quotes_with_ticker.groupBy(
        month_start(F.col("fetched_at").cast("date")).alias("month")
    )
    estimates = by_month.agg(
        F.count("*").alias("n_period_rows"), top_k.alias("frequent")
    ).select(
        month_label(F.col("month")).alias("period"),
        F.inline("frequent").alias("ticker", "n_rows"),
        "n_period_rows",
    )
    return estimates.filter(F.col("n_rows") >= min_share * F.col("n_period_rows"))
