"""Jobs for dividends, splits and the returns adjusted for them."""

from pyspark.sql import DataFrame, SparkSession

from closebell.analytics import events, income
from closebell.market.view import Market
from closebell.settings import BRAZIL, MarketSettings


def top_dividend_payer(
    spark: SparkSession, source: str, settings: MarketSettings = BRAZIL
) -> DataFrame:
    """Find the assets with the highest cash dividends per share, per year and overall."""
    market = Market(spark, source, settings)
    return income.top_dividend_payers(market.payments(), market.listed())


def split_adjusted_prices(
    spark: SparkSession, source: str, settings: MarketSettings = BRAZIL
) -> DataFrame:
    """Adjust historical closing prices and volumes for splits so they are comparable over time."""
    market = Market(spark, source, settings)
    adjusted = income.adjust_for_splits(market.daily_quotes(), market.splits())
    return adjusted.select(
        "ticker", "date", "split_factor", "adjusted_close", "adjusted_volume"
    )


def total_returns(
    spark: SparkSession, source: str, settings: MarketSettings = BRAZIL
) -> DataFrame:
    """Compute yearly price returns and total returns with dividends reinvested."""
    market = Market(spark, source, settings)
    return income.total_returns(market.closes(), market.payments(), market.splits())


def trailing_dividend_yield(
    spark: SparkSession, source: str, settings: MarketSettings = BRAZIL
) -> DataFrame:
    """Compute the trailing twelve-month dividend yield at each month's close, for income screening."""
    market = Market(spark, source, settings)
    return income.trailing_yield(market.closes(), market.payments())


def holding_irr(
    spark: SparkSession, source: str, settings: MarketSettings = BRAZIL
) -> DataFrame:
    """Compute the annualised buy-and-hold internal rate of return (IRR), including dividends."""
    market = Market(spark, source, settings)
    return income.holding_irr(market.closes(), market.payments(), market.splits())


def holding_vs_benchmark(
    spark: SparkSession, source: str, settings: MarketSettings = BRAZIL
) -> DataFrame:
    """Compare buy-and-hold returns, including dividends and splits, with the benchmark over the same period."""
    market = Market(spark, source, settings)
    return income.holding_vs_benchmark(
        market.closes(), market.payments(), market.splits(), market.daily_rates()
    )


def sector_dividends(
    spark: SparkSession, source: str, settings: MarketSettings = BRAZIL
) -> DataFrame:
    """Compare sectors by the yearly dividend yield of their assets."""
    market = Market(spark, source, settings)
    return income.sector_dividends(
        market.closes(), market.payments(), market.splits(), market.registry()
    )


def savings_plan(
    spark: SparkSession, source: str, settings: MarketSettings = BRAZIL
) -> DataFrame:
    """Compare a fixed monthly investment in each asset with the same contributions earning the benchmark rate."""
    market = Market(spark, source, settings)
    return income.savings_plan(
        market.closes(), market.payments(), market.splits(), market.daily_rates()
    )


def corporate_action_study(
    spark: SparkSession, source: str, settings: MarketSettings = BRAZIL, reach: int = 10
) -> DataFrame:
    """Run an event study of returns relative to the market in the days around dividends and splits."""
    market = Market(spark, source, settings)
    return events.event_study(
        income.holding_intervals(market.closes(), market.payments(), market.splits()),
        reach,
    )
