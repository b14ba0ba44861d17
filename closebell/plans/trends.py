"""Price trend jobs at the asset, sector and market level."""

from pyspark.sql import DataFrame, SparkSession

from closebell.analytics import overview, trends
from closebell.market.view import Market
from closebell.settings import BRAZIL, MarketSettings


def monthly_bars(
    spark: SparkSession, source: str, settings: MarketSettings = BRAZIL
) -> DataFrame:
    """Aggregate daily bars into monthly OHLC bars per ticker, with volume and average traded price."""
    return trends.monthly_bars(Market(spark, source, settings).bars())


def trailing_returns(
    spark: SparkSession, source: str, settings: MarketSettings = BRAZIL
) -> DataFrame:
    """Compute trailing 1-, 3-, 6- and 12-month returns at each month end."""
    return trends.trailing_returns(Market(spark, source, settings).closes())


def momentum_deciles(
    spark: SparkSession,
    source: str,
    settings: MarketSettings = BRAZIL,
    lookback: int = 6,
) -> DataFrame:
    """Backtest momentum by ranking assets into deciles on past return and measuring each decile's next-month return."""
    return trends.momentum_deciles(Market(spark, source, settings).closes(), lookback)


def moving_average_crossovers(
    spark: SparkSession,
    source: str,
    settings: MarketSettings = BRAZIL,
    short_window: int = 20,
    long_window: int = 50,
) -> DataFrame:
    """Find signals where the short moving average of closes crosses above or below the long moving average."""
    return trends.moving_average_crossovers(
        Market(spark, source, settings).closes(), short_window, long_window
    )


def sector_index(
    spark: SparkSession, source: str, settings: MarketSettings = BRAZIL
) -> DataFrame:
    """Compute an equal-weighted index per sector, with a base of 100 and daily rebalancing."""
    market = Market(spark, source, settings)
    return overview.sector_index(market.returns(), market.registry())


def turnover_rollup(
    spark: SparkSession, source: str, settings: MarketSettings = BRAZIL
) -> DataFrame:
    """Roll up monthly turnover from the industry level to the market total."""
    market = Market(spark, source, settings)
    return overview.turnover_rollup(market.daily_quotes(), market.registry())


def market_breadth(
    spark: SparkSession, source: str, settings: MarketSettings = BRAZIL
) -> DataFrame:
    """Compute daily market breadth: advances, declines, and one-year highs and lows."""
    return overview.market_breadth(Market(spark, source, settings).closes())
