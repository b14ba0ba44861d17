"""Jobs for company reference data and its change history."""

from pyspark.sql import DataFrame, SparkSession

from closebell.market import lineage, profiles, registry
from closebell.market.view import Market
from closebell.settings import BRAZIL, MarketSettings


def enrich_listings(
    spark: SparkSession, source: str, settings: MarketSettings = BRAZIL
) -> DataFrame:
    """Join each listing to all of its fetched profiles, unlike the registry, which keeps only the first."""
    market = Market(spark, source, settings)
    return registry.enrich_listings(market.listings(), market.profiles())


def profile_history(
    spark: SparkSession, source: str, settings: MarketSettings = BRAZIL
) -> DataFrame:
    """Build a slowly changing dimension (SCD Type 2) of company profiles with validity intervals."""
    return profiles.build_profile_history(Market(spark, source, settings).profiles())


def sector_as_of_date(
    spark: SparkSession, source: str, settings: MarketSettings = BRAZIL
) -> DataFrame:
    """Add the point-in-time sector classification to quotes, to avoid look-ahead bias in backtests."""
    market = Market(spark, source, settings)
    return profiles.with_sector_as_of(
        market.daily_quotes().select("ticker", "date", "close"), market.profiles()
    )


def instrument_lineage(
    spark: SparkSession, source: str, settings: MarketSettings = BRAZIL
) -> DataFrame:
    """Link renamed tickers through shared ISINs and redirected lookups, and give each group a canonical identifier."""
    market = Market(spark, source, settings)
    return lineage.build_instrument_lineage(market.listings(), market.profiles())


def stitched_histories(
    spark: SparkSession, source: str, settings: MarketSettings = BRAZIL
) -> DataFrame:
    """Combine each renamed instrument's closing prices into one continuous history across ticker changes."""
    closes = Market(spark, source, settings).closes()
    return lineage.stitch_histories(closes, instrument_lineage(spark, source, settings))
