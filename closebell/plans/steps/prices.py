"""Steps that transform raw quotes into the prices table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closebell.functions.dates import day_label, parse_iso_date
from closebell.functions.numbers import factor_to_percent, price_ratio
from closebell.market import listings, prices, quotes
from closebell.market.view import Market
from closebell.settings import BRAZIL, MarketSettings


def quotes_from_start(
    spark: SparkSession, source: str, settings: MarketSettings = BRAZIL
) -> DataFrame:
    """Filter to bars that have a ticker and are dated on or after the start date, keeping all columns."""
    return quotes.filter_from_date(
        quotes.replace_nan_with_null(
            Market(spark, source, settings).feed("quotes_raw")
        ),
        settings.start,
    )


def quotes_of_listed(
    spark: SparkSession, source: str, settings: MarketSettings = BRAZIL
) -> DataFrame:
    """Filter bars to listed tickers, keeping all columns and dates."""
    market = Market(spark, source, settings)
    return listings.filter_feed_to_listed(
        quotes.replace_nan_with_null(market.feed("quotes_raw")), market.listed()
    )


def quote_columns(
    spark: SparkSession, source: str, settings: MarketSettings = BRAZIL
) -> DataFrame:
    """Select the columns needed to build prices, for bars on or after the start date."""
    return quotes.select_quotes(
        Market(spark, source, settings).feed("quotes_raw"), settings.start
    )


def stack_quotes_and_rates(
    spark: SparkSession, source: str, settings: MarketSettings = BRAZIL
) -> DataFrame:
    """Union quotes and rates without deduplicating."""
    market = Market(spark, source, settings)
    return prices.stack(market.quotes(), market.rates())


def first_prices(
    spark: SparkSession, source: str, settings: MarketSettings = BRAZIL
) -> DataFrame:
    """Deduplicate by date and ticker, preferring quotes over rates, then the earliest arrival."""
    return prices.deduplicate_prices(stack_quotes_and_rates(spark, source, settings))


def previous_closes(
    spark: SparkSession, source: str, settings: MarketSettings = BRAZIL
) -> DataFrame:
    """Return each close with the close from the ticker's previous row."""
    return _select_price_columns(spark, source, settings, "close", "prev_close")


def close_ratios(
    spark: SparkSession, source: str, settings: MarketSettings = BRAZIL
) -> DataFrame:
    """Return the ratio of each close to the previous close: infinite after a zero close, and null where undefined."""
    ratio = price_ratio(F.col("close"), F.col("prev_close"))
    return previous_closes(spark, source, settings).withColumn("ratio", ratio)


def daily_factors(
    spark: SparkSession, source: str, settings: MarketSettings = BRAZIL
) -> DataFrame:
    """Return each daily factor with the current and previous close."""
    return _select_price_columns(
        spark, source, settings, "close", "prev_close", "daily_factor"
    )


def filled_factors(
    spark: SparkSession, source: str, settings: MarketSettings = BRAZIL
) -> DataFrame:
    """Return each daily factor, flagging those that defaulted to 1 because the price ratio is undefined."""
    is_filled = (
        price_ratio(F.col("close"), F.col("prev_close")).isNull().alias("is_filled")
    )
    return daily_factors(spark, source, settings).select(
        "date", "ticker", "daily_factor", is_filled
    )


def daily_variations(
    spark: SparkSession, source: str, settings: MarketSettings = BRAZIL
) -> DataFrame:
    """Return each daily return with the current and previous close."""
    return _select_price_columns(
        spark, source, settings, "close", "prev_close", "daily_variation"
    )


def variation_origins(
    spark: SparkSession, source: str, settings: MarketSettings = BRAZIL
) -> DataFrame:
    """Flag whether each daily return was computed from closes or taken from the benchmark rate."""
    is_computed = F.col("ticker") != settings.benchmark
    return _select_price_columns(spark, source, settings, "daily_variation").withColumn(
        "is_computed", is_computed
    )


def variation_units(
    spark: SparkSession, source: str, settings: MarketSettings = BRAZIL
) -> DataFrame:
    """Express each daily return as a fraction, a factor and a percentage."""
    factor = 1 + F.col("daily_variation")
    unit_columns = {"factor": factor, "percent": factor_to_percent(factor)}
    return _select_price_columns(
        spark, source, settings, "daily_variation"
    ).withColumns(unit_columns)


def month_to_date_returns(
    spark: SparkSession, source: str, settings: MarketSettings = BRAZIL
) -> DataFrame:
    """Return daily and compounded month-to-date returns."""
    return _select_price_columns(
        spark, source, settings, "daily_variation", "month_accumulated_variation"
    )


def year_to_date_returns(
    spark: SparkSession, source: str, settings: MarketSettings = BRAZIL
) -> DataFrame:
    """Return daily and compounded year-to-date returns."""
    return _select_price_columns(
        spark, source, settings, "daily_variation", "year_accumulated_variation"
    )


def accumulated_factors(
    spark: SparkSession, source: str, settings: MarketSettings = BRAZIL
) -> DataFrame:
    """Return month-to-date and year-to-date returns with their published accumulated factors."""
    returns = _select_price_columns(
        spark,
        source,
        settings,
        "month_accumulated_variation",
        "year_accumulated_variation",
    )
    return prices.with_accumulated_factors(returns)


def date_parts(
    spark: SparkSession, source: str, settings: MarketSettings = BRAZIL
) -> DataFrame:
    """Return each price row's date with its year, month and day."""
    return _select_price_columns(spark, source, settings, "year", "month", "day")


def dates_as_text(
    spark: SparkSession, source: str, settings: MarketSettings = BRAZIL
) -> DataFrame:
    """Return each daily quote's date with its published string representation."""
    daily_quotes = Market(spark, source, settings).daily_quotes()
    return daily_quotes.select(
        "ticker", "date", day_label(F.col("date")).alias("date_text")
    )


def dates_from_text(
    spark: SparkSession, source: str, settings: MarketSettings = BRAZIL
) -> DataFrame:
    """Return each price row's published date string with the date parsed from it."""
    published = _select_price_columns(spark, source, settings).withColumnRenamed(
        "date", "date_text"
    )
    return published.withColumn("date", parse_iso_date(F.col("date_text")))


def sorted_prices(
    spark: SparkSession, source: str, settings: MarketSettings = BRAZIL
) -> DataFrame:
    """Order the prices table by ticker and date, for presentation."""
    return Market(spark, source, settings).prices().orderBy("ticker", "date")


def _select_price_columns(
    spark: SparkSession, source: str, settings: MarketSettings, *columns: str
) -> DataFrame:
    """Select the key columns and ``columns`` from the prices table. Catalyst prunes unused window expressions."""
    return Market(spark, source, settings).prices().select("date", "ticker", *columns)
