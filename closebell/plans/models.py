"""Statistical modelling and machine learning jobs."""

from pyspark.sql import DataFrame, SparkSession

from closebell.analytics.performance import comparable_months, monthly_returns
from closebell.market.view import Market
from closebell.models import (
    anomalies,
    beaters,
    comovement,
    factor,
    sectors,
    styles,
    volatility,
)
from closebell.settings import BRAZIL, MarketSettings


def correlated_peers(
    spark: SparkSession,
    source: str,
    settings: MarketSettings = BRAZIL,
    top_n: int = 3,
    block_size: int = 512,
) -> DataFrame:
    """Find each asset's ``top_n`` most correlated peers in the same industry."""
    market = Market(spark, source, settings)
    return comovement.find_correlated_peers(
        market.returns(), market.registry(), top_n, block_size=block_size
    )


def approx_comoving_pairs(
    spark: SparkSession,
    source: str,
    settings: MarketSettings = BRAZIL,
    threshold: float = 0.8,
) -> DataFrame:
    """Find highly correlated pairs in any industry, such as two share classes, which offer no diversification."""
    return comovement.find_comoving_pairs(
        Market(spark, source, settings).returns(), threshold
    )


def market_factor_loadings(
    spark: SparkSession, source: str, settings: MarketSettings = BRAZIL
) -> DataFrame:
    """Compute each asset's loading on the market factor, the dominant common component of returns."""
    return factor.compute_factor_loadings(Market(spark, source, settings).returns())


def cluster_assets(
    spark: SparkSession,
    source: str,
    settings: MarketSettings = BRAZIL,
    n_styles: int = 8,
) -> DataFrame:
    """Cluster assets into styles by drift, volatility and trading volume."""
    return styles.cluster_styles(
        styles.compute_style_features(Market(spark, source, settings).returns()),
        n_styles,
    )


def predict_benchmark_beaters(
    spark: SparkSession, source: str, settings: MarketSettings = BRAZIL
) -> DataFrame:
    """Predict each asset's monthly probability of outperforming the benchmark, training on the first year."""
    market = Market(spark, source, settings)
    months = comparable_months(
        monthly_returns(market.asset_prices()), monthly_returns(market.daily_rates())
    )
    return beaters.predict_outperformers(
        beaters.build_monthly_samples(months), settings.start.year
    )


def forecast_volatility(
    spark: SparkSession, source: str, settings: MarketSettings = BRAZIL
) -> DataFrame:
    """Forecast volatility for each month after the first year, using only data from earlier months."""
    monthly = volatility.compute_monthly_volatility(
        Market(spark, source, settings).returns()
    )
    return volatility.forecast_volatility(monthly, settings.start.year)


def infer_missing_sector(
    spark: SparkSession, source: str, settings: MarketSettings = BRAZIL
) -> DataFrame:
    """Predict each company's sector from its business summary, to impute missing sectors in the registry."""
    market = Market(spark, source, settings)
    profiles = market.profiles(verbatim={"summary": "longBusinessSummary"})
    return sectors.predict_sectors(
        sectors.get_company_summaries(profiles, market.listed())
    )


def unusual_trading_scores(
    spark: SparkSession,
    source: str,
    settings: MarketSettings = BRAZIL,
    threshold: float = 8.0,
) -> DataFrame:
    """Compute a daily multivariate anomaly score from return, range and volume, relative to each asset's baseline."""
    market = Market(spark, source, settings)
    return anomalies.score_days(
        anomalies.compute_trading_signals(
            market.bars(), market.payments(), market.splits()
        ),
        threshold,
    )
