"""Portfolio backtesting, risk simulation and optimization jobs."""

from pyspark.sql import DataFrame, SparkSession

from closebell.analytics.income import holding_intervals
from closebell.market.view import Market
from closebell.portfolios import backtest, minimum_variance, simulation
from closebell.settings import BRAZIL, MarketSettings


def portfolio_backtest(
    spark: SparkSession,
    source: str,
    settings: MarketSettings = BRAZIL,
    cost: float = 0.001,
) -> DataFrame:
    """Backtest buying each month's benchmark outperformers, including dividends and net of transaction costs."""
    market = Market(spark, source, settings)
    intervals = holding_intervals(market.closes(), market.payments(), market.splits())
    return backtest.backtest_winners(intervals, market.benchmark_returns(), cost)


def simulate_portfolio_risk(
    spark: SparkSession,
    source: str,
    settings: MarketSettings = BRAZIL,
    horizon: int = 21,
    n_scenarios: int = 20_000,
    seed: int = 0,
) -> DataFrame:
    """Estimate sector and market-wide losses over ``horizon`` trading days by resampling historical daily returns."""
    market = Market(spark, source, settings)
    intervals = holding_intervals(market.closes(), market.payments(), market.splits())
    return simulation.summarize_losses(
        simulation.simulate_losses(
            intervals, market.registry(), horizon, n_scenarios, seed
        )
    )


def minimum_variance_portfolio(
    spark: SparkSession,
    source: str,
    settings: MarketSettings = BRAZIL,
    shrinkage: float = 0.1,
) -> DataFrame:
    """Compute long-only minimum-variance portfolio weights across all assets."""
    return minimum_variance.compute_minimum_variance_weights(
        Market(spark, source, settings).returns(), shrinkage
    )
