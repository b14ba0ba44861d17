"""Selection of a market's listed instruments. String comparisons are case- and whitespace-sensitive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebell.functions.text import symbol_to_ticker, token_to_null
from closebell.operators.joins import skew_join
from closebell.settings import MarketSettings

LISTING_FIELDS = ("country", "name", "full_name", "isin", "currency", "ticker")


def select_listings(listings_raw: DataFrame, settings: MarketSettings) -> DataFrame:
    """Select the market's listings, derive their tickers and convert null tokens to null. Duplicates are kept."""
    return (
        listings_raw.filter(F.col("country") == settings.country)
        .withColumn("ticker", symbol_to_ticker(F.col("symbol"), settings.suffix))
        .withColumns({name: token_to_null(name) for name in LISTING_FIELDS})
        .select("src_seq", *LISTING_FIELDS)
    )


def get_listed_tickers(listings: DataFrame) -> DataFrame:
    """Return the distinct non-null tickers in the listings."""
    return listings.select("ticker").filter(F.isnotnull("ticker")).distinct()


def filter_feed_to_listed(
    feed: DataFrame, listed_tickers: DataFrame, ticker_column: str = "ticker"
) -> DataFrame:
    """Filter a raw feed to rows whose ``ticker_column`` is listed. The feed may be heavily skewed by ticker."""
    return skew_join(
        feed, listed_tickers.toDF(ticker_column), ticker_column, "src_seq", "left_semi"
    )
