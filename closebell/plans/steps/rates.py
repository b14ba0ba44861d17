"""Steps that transform the raw rate feed into benchmark rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closebell.market.rates import parse_rates
from closebell.market.view import Market
from closebell.settings import BRAZIL, MarketSettings


def parse_rate_dates(
    spark: SparkSession, source: str, settings: MarketSettings = BRAZIL
) -> DataFrame:
    """Return each rate's raw day/month/year string with the parsed date."""
    return _read_parsed_rates(spark, source, settings).select("src_seq", "data", "date")


def rates_as_fractions(
    spark: SparkSession, source: str, settings: MarketSettings = BRAZIL
) -> DataFrame:
    """Return each rate's raw percentage with the parsed daily rate as a fraction."""
    return _read_parsed_rates(spark, source, settings).select(
        "src_seq", "valor", "daily_variation"
    )


def tag_rates(
    spark: SparkSession, source: str, settings: MarketSettings = BRAZIL
) -> DataFrame:
    """Return the raw rates with the pseudo-ticker that identifies them in the prices table."""
    return _read_parsed_rates(spark, source, settings).select(
        "src_seq", "data", "valor", "ticker"
    )


def rates_from_first_year(
    spark: SparkSession, source: str, settings: MarketSettings = BRAZIL
) -> DataFrame:
    """Filter the raw rates to those dated in the market's first year or later."""
    filtered_rates = _read_parsed_rates(spark, source, settings).filter(
        F.col("date") >= settings.rates_start
    )
    return filtered_rates.select("src_seq", "data", "valor")


def normalize_rates(
    spark: SparkSession, source: str, settings: MarketSettings = BRAZIL
) -> DataFrame:
    """Normalize the raw rates into benchmark rows, without staging them."""
    return Market(spark, source, settings).rates()


def _read_parsed_rates(
    spark: SparkSession, source: str, settings: MarketSettings
) -> DataFrame:
    return parse_rates(
        Market(spark, source, settings).feed("rates_raw"), settings.benchmark
    )
