"""Steps that transform raw listings and profiles into the registry."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closebell.functions.text import symbol_to_ticker
from closebell.market.view import Market
from closebell.operators.duplicates import first_per_key, summarize_duplicates
from closebell.settings import BRAZIL, MarketSettings


def derive_tickers(
    spark: SparkSession, source: str, settings: MarketSettings = BRAZIL
) -> DataFrame:
    """Return each of the market's exchange symbols with its derived ticker."""
    listings = (
        Market(spark, source, settings)
        .feed("listings_raw")
        .filter(F.col("country") == settings.country)
    )
    return listings.select(
        "src_seq",
        "symbol",
        symbol_to_ticker(F.col("symbol"), settings.suffix).alias("ticker"),
    )


def answered_tickers(
    spark: SparkSession, source: str, settings: MarketSettings = BRAZIL
) -> DataFrame:
    """Return each lookup's requested ticker with the symbol in the response, which becomes its ``ticker``."""
    return (
        Market(spark, source, settings)
        .profiles()
        .select("src_seq", "requested_ticker", "ticker")
    )


def listings_have_duplicates(
    spark: SparkSession, source: str, settings: MarketSettings = BRAZIL
) -> DataFrame:
    """Return a single row indicating whether any ticker has duplicate listings."""
    return summarize_duplicates(
        Market(spark, source, settings).listings(), ["ticker"]
    ).select("has_duplicates")


def first_listings(
    spark: SparkSession, source: str, settings: MarketSettings = BRAZIL
) -> DataFrame:
    """Deduplicate listings by ticker, keeping the first row."""
    return first_per_key(Market(spark, source, settings).listings(), ["ticker"])


def first_profiles(
    spark: SparkSession, source: str, settings: MarketSettings = BRAZIL
) -> DataFrame:
    """Deduplicate profiles by ticker, keeping the first row and dropping ``country``, which the registry ignores."""
    return first_per_key(
        Market(spark, source, settings).dataset("profiles").drop("country"), ["ticker"]
    )


def compare_countries(
    spark: SparkSession, source: str, settings: MarketSettings = BRAZIL
) -> DataFrame:
    """Return each ticker's listing country and profile country. The registry keeps only the listing country."""
    market = Market(spark, source, settings)
    listings, profiles = (
        first_per_key(market.dataset(name), ["ticker"])
        for name in ("listings", "profiles")
    )
    profile_countries = profiles.select(
        "ticker", F.col("country").alias("profile_country")
    )
    return listings.select("ticker", "country").join(
        profile_countries, "ticker", "left"
    )
