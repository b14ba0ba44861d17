"""Jobs for asset and sector performance against the benchmark. ``year`` defaults to the market's start year."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closebell.analytics import performance
from closebell.market.view import Market
from closebell.settings import BRAZIL, MarketSettings


def period_returns(
    spark: SparkSession, source: str, settings: MarketSettings = BRAZIL
) -> DataFrame:
    """Compute monthly and yearly returns for each ticker, including the benchmark."""
    market = Market(spark, source, settings)
    assets, benchmark = map(
        performance.period_returns, (market.asset_prices(), market.benchmark_returns())
    )
    return assets.unionByName(benchmark)


def monthly_return_matrix(
    spark: SparkSession, source: str, settings: MarketSettings = BRAZIL
) -> DataFrame:
    """Pivot returns into a year-by-month table, with the yearly total as the last column."""
    market = Market(spark, source, settings)
    assets, benchmark = map(
        performance.return_matrix, (market.asset_prices(), market.benchmark_returns())
    )
    return assets.unionByName(benchmark)


def best_worst_asset(
    spark: SparkSession,
    source: str,
    settings: MarketSettings = BRAZIL,
    year: int | None = None,
) -> DataFrame:
    """Find the best- and worst-performing assets of a year, including ties."""
    assets, _ = _get_returns_for_year(
        Market(spark, source, settings), year or settings.start.year
    )
    return performance.best_and_worst_performers(assets)


def assets_vs_benchmark(
    spark: SparkSession, source: str, settings: MarketSettings = BRAZIL
) -> DataFrame:
    """Compare each asset's yearly return with the return of the benchmark interest rate."""
    market = Market(spark, source, settings)
    assets, benchmark = map(
        performance.yearly_returns, (market.asset_prices(), market.benchmark_returns())
    )
    comparison = performance.compare_to_benchmark(assets, benchmark, "year")
    return comparison.select(
        "ticker", "year", "n_returns", "return_pct", "benchmark_pct", "beats_benchmark"
    )


def count_beating_benchmark(
    spark: SparkSession,
    source: str,
    settings: MarketSettings = BRAZIL,
    year: int | None = None,
) -> DataFrame:
    """Return one row with the number of assets that outperformed the benchmark in a year."""
    year = year or settings.start.year
    return performance.count_outperformers(
        *_get_returns_for_year(Market(spark, source, settings), year), year
    )


def sector_ranking(
    spark: SparkSession,
    source: str,
    settings: MarketSettings = BRAZIL,
    year: int | None = None,
    by: str = "mean_return_pct",
) -> DataFrame:
    """Rank sectors for a year on the ``by`` column, which defaults to the mean return of their assets."""
    market = Market(spark, source, settings)
    assets, benchmark = _get_returns_for_year(market, year or settings.start.year)
    return performance.rank_sectors(
        performance.compare_to_benchmark(assets, benchmark, "year"),
        market.registry(),
        by,
    )


def sector_top_assets(
    spark: SparkSession, source: str, settings: MarketSettings = BRAZIL, top_n: int = 5
) -> DataFrame:
    """Find the ``top_n`` assets by return per sector and month, with the number of assets ranked."""
    market = Market(spark, source, settings)
    return performance.sector_leaders(
        performance.monthly_returns(market.asset_prices()), market.registry(), top_n
    )


def excess_return_curve(
    spark: SparkSession, source: str, settings: MarketSettings = BRAZIL
) -> DataFrame:
    """Compare each asset's year-to-date return with the benchmark's, in percentage points and in relative terms."""
    market = Market(spark, source, settings)
    return performance.ytd_returns_vs_benchmark(
        market.asset_prices(), market.benchmark_prices()
    )


def benchmark_beating_streaks(
    spark: SparkSession, source: str, settings: MarketSettings = BRAZIL
) -> DataFrame:
    """Compute each asset's streaks of consecutive months outperforming the benchmark."""
    market = Market(spark, source, settings)
    assets, benchmark = map(
        performance.monthly_returns, (market.asset_prices(), market.benchmark_returns())
    )
    return performance.winning_streaks(performance.comparable_months(assets, benchmark))


def _get_returns_for_year(market: Market, year: int) -> tuple[DataFrame, DataFrame]:
    """Compute the asset and benchmark returns for one year.

    Later quotes are filtered out at the scan. Earlier ones are read, since January's first return needs the
    previous close.
    """
    in_year = F.col("year") == year
    assets = market.asset_prices(until=date(year, 12, 31)).filter(in_year)
    return performance.yearly_returns(assets), performance.yearly_returns(
        market.benchmark_returns().filter(in_year)
    )
