"""Market-level and sector-level aggregates.

Partial aggregation runs within each partition before the shuffle, so large sectors don't cause skew. Running
totals are computed afterwards, over one row per day.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from closebell.functions.dates import month_label, month_start
from closebell.market.quotes import ticker_date_window, traded
from closebell.market.registry import with_company_fields
from closebell.operators.rolling import with_trailing_range


def sector_index(returns: DataFrame, registry: DataFrame) -> DataFrame:
    """Compute a daily equal-weighted index per sector (base 100). Assets without a sector form their own group."""
    by_sector_date = with_company_fields(returns, registry, "sector").groupBy(
        "sector", "date"
    )
    daily_means = by_sector_date.agg(
        F.count("*").alias("n_assets"), F.avg("daily_return").alias("mean_return")
    )
    cumulative_window = Window.partitionBy("sector").orderBy("date")
    return daily_means.withColumn(
        "index_level", 100 * F.product(1 + F.col("mean_return")).over(cumulative_window)
    )


def turnover_rollup(quotes: DataFrame, registry: DataFrame) -> DataFrame:
    """Roll up monthly traded value and market share at the industry, sector and market ``grain``.

    Pre-aggregating by ticker and month shrinks the join and avoids a distinct count.
    """
    by_month = traded(quotes).groupBy(
        "ticker", month_start(F.col("date")).alias("month")
    )
    per_ticker = with_company_fields(
        by_month.agg(F.sum("traded_value").alias("traded_value")),
        registry,
        "sector",
        "industry",
    )
    grouping_sets = [["month", "sector", "industry"], ["month", "sector"], ["month"]]
    all_sectors = F.grouping("sector") == 1
    all_industries = F.grouping("industry") == 1
    grain = (
        F.when(all_sectors, "market")
        .when(all_industries, "sector")
        .otherwise("industry")
    )
    totals = per_ticker.groupingSets(grouping_sets, *grouping_sets[0]).agg(
        grain.alias("grain"),
        F.count("*").alias("n_tickers"),
        F.sum("traded_value").alias("traded_value"),
    )
    market_total = F.max(
        F.when(F.col("grain") == "market", F.col("traded_value"))
    ).over(Window.partitionBy("month"))
    return totals.select(
        month_label(F.col("month")).alias("period"),
        "grain",
        "sector",
        "industry",
        "n_tickers",
        "traded_value",
        (F.col("traded_value") / market_total).alias("market_share"),
    )


def market_breadth(closes: DataFrame, lookback_days: int = 365) -> DataFrame:
    """Count advancing, declining and unchanged assets per day, plus new highs and lows over the lookback period."""
    close = F.col("close")
    lagged = closes.withColumn("previous", F.lag(close).over(ticker_date_window()))
    with_range = with_trailing_range(lagged, "close", "ticker", "date", lookback_days)
    counts = with_range.groupBy("date").agg(
        F.count("*").alias("n_quoted"),
        F.count_if(close > F.col("previous")).alias("n_up"),
        F.count_if(close < F.col("previous")).alias("n_down"),
        F.count_if(close == F.col("previous")).alias("n_flat"),
        F.count_if(close > F.col("high")).alias("n_new_highs"),
        F.count_if(close < F.col("low")).alias("n_new_lows"),
    )
    return counts.withColumn(
        "advance_decline_line",
        F.sum(F.col("n_up") - F.col("n_down")).over(Window.orderBy("date")),
    )
