"""Volatility, downside risk and risk-adjusted return jobs."""

from pyspark.sql import DataFrame, SparkSession

from closebell.analytics import risk
from closebell.market.view import Market
from closebell.quality.market_days import build_market_calendar
from closebell.settings import BRAZIL, MarketSettings
from closebell.workspace import materialize


def rolling_volatility(
    spark: SparkSession, source: str, settings: MarketSettings = BRAZIL
) -> DataFrame:
    """Compute rolling volatility for each day over windows of about one month and one quarter."""
    return risk.rolling_volatility(Market(spark, source, settings).returns())


def ewma_volatility(
    spark: SparkSession,
    source: str,
    settings: MarketSettings = BRAZIL,
    decay: float = 0.94,
) -> DataFrame:
    """Compute exponentially weighted volatility, and each return relative to the previous day's estimate."""
    return risk.ewma_volatility(Market(spark, source, settings).returns(), decay)


def max_drawdown(
    spark: SparkSession, source: str, settings: MarketSettings = BRAZIL
) -> DataFrame:
    """Compute each asset's maximum drawdown, with the drawdown and recovery dates."""
    return risk.max_drawdown(Market(spark, source, settings).closes())


def risk_adjusted_returns(
    spark: SparkSession, source: str, settings: MarketSettings = BRAZIL
) -> DataFrame:
    """Compute Sharpe and Sortino ratios per asset and year."""
    market = Market(spark, source, settings)
    return risk.risk_adjusted_returns(market.returns(), market.daily_rates())


def market_beta(
    spark: SparkSession, source: str, settings: MarketSettings = BRAZIL
) -> DataFrame:
    """Compute market beta per asset and year, separating systematic from idiosyncratic movement."""
    return risk.market_beta(Market(spark, source, settings).returns())


def value_at_risk(
    spark: SparkSession, source: str, settings: MarketSettings = BRAZIL
) -> DataFrame:
    """Compute one-day 95% value at risk (VaR) and expected shortfall per asset and year."""
    return risk.value_at_risk(Market(spark, source, settings).returns())


def liquidity_profile(
    spark: SparkSession, source: str, settings: MarketSettings = BRAZIL
) -> DataFrame:
    """Compute liquidity metrics to assess whether each asset's returns are achievable in practice."""
    market = Market(spark, source, settings)
    return risk.liquidity(
        market.daily_quotes(),
        materialize(build_market_calendar(market.closes(), market.rates())),
    )
