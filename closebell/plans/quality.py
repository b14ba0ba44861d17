"""Data quality reports on duplicates, missing data and anomalies."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closebell.market.prices import (
    find_duplicate_prices,
    stack,
    deduplicate_prices_with_counts,
)
from closebell.market.quotes import filter_from_date
from closebell.market.view import Market
from closebell.operators.duplicates import find_duplicate_rows, summarize_duplicates
from closebell.quality import feeds, lookups, market_days, quotes
from closebell.schemas import STAGED_KEYS
from closebell.settings import BRAZIL, MarketSettings
from closebell.sources.files import write_with_quarantine
from closebell.sources.history_files import HISTORY_COLUMNS, parse_history_lines
from closebell.workspace import resolve_output_dir


def duplicate_listings(
    spark: SparkSession, source: str, settings: MarketSettings = BRAZIL
) -> DataFrame:
    """Return listings that share a ticker, for auditing which row deduplication keeps."""
    listings = (
        Market(spark, source, settings)
        .listings()
        .select("src_seq", "ticker", "name", "isin")
    )
    return find_duplicate_rows(listings, ["ticker"])


def duplicate_prices(
    spark: SparkSession, source: str, settings: MarketSettings = BRAZIL
) -> DataFrame:
    """Return quotes and rates that share a ticker and date, for auditing which row deduplication keeps."""
    market = Market(spark, source, settings)
    quotes_and_rates = stack(market.quotes(), market.rates())
    return find_duplicate_prices(
        quotes_and_rates, deduplicate_prices_with_counts(quotes_and_rates)
    )


def duplicate_summary(
    spark: SparkSession, source: str, settings: MarketSettings = BRAZIL
) -> DataFrame:
    """Summarize exact and conflicting duplicates per dataset."""
    market = Market(spark, source, settings)
    summaries = [
        summarize_duplicates(market.dataset(name), keys).select(
            F.lit(name).alias("dataset"), "*"
        )
        for name, keys in STAGED_KEYS.items()
    ]
    return reduce(DataFrame.unionByName, summaries)


def missing_profiles(
    spark: SparkSession, source: str, settings: MarketSettings = BRAZIL
) -> DataFrame:
    """List tickers without a successful profile lookup, with the reason, so they can be retried."""
    market = Market(spark, source, settings)
    return lookups.find_missing_profiles(market.listed(), market.lookups())


def profile_key_census(
    spark: SparkSession, source: str, settings: MarketSettings = BRAZIL
) -> DataFrame:
    """Count the keys and value types in lookup payloads to detect provider schema drift."""
    return lookups.summarize_payload_keys(
        Market(spark, source, settings).feed("profiles_raw")
    )


def validate_quote_bars(
    spark: SparkSession,
    source: str,
    settings: MarketSettings = BRAZIL,
    output: str | None = None,
) -> DataFrame:
    """Validate raw bars, write them to clean and quarantine directories, and return one row per rule violation."""
    validated = quotes.with_rule_violations(
        Market(spark, source, settings).feed("quotes_raw")
    )
    _, quarantined = write_with_quarantine(
        validated, "broken_rules", f"{resolve_output_dir(spark, output)}/bars"
    )
    return quarantined.select(
        "src_seq", F.explode("broken_rules").alias("rule_name"), "ticker", "date"
    )


def read_history_files(
    spark: SparkSession,
    source: str,
    settings: MarketSettings = BRAZIL,
    output: str | None = None,
) -> DataFrame:
    """Parse each downloaded CSV file using its own header, and quarantine malformed records."""
    parsed = parse_history_lines(Market(spark, source, settings).feed("history_files"))
    valid, _ = write_with_quarantine(
        parsed, "reason", f"{resolve_output_dir(spark, output)}/history"
    )
    return valid.select(*HISTORY_COLUMNS)


def reconcile_history_files(
    spark: SparkSession, source: str, settings: MarketSettings = BRAZIL
) -> DataFrame:
    """Reconcile each ticker's stored closes against the downloaded history files."""
    market = Market(spark, source, settings)
    return quotes.reconcile_closes(market.daily_quotes(), market.downloaded_closes())


def quote_gaps(
    spark: SparkSession, source: str, settings: MarketSettings = BRAZIL
) -> DataFrame:
    """Find gaps in each ticker's quote history, measured in trading days."""
    market = Market(spark, source, settings)
    return market_days.find_quote_gaps(market.closes(), market.rates())


def filled_price_calendar(
    spark: SparkSession, source: str, settings: MarketSettings = BRAZIL
) -> DataFrame:
    """Forward-fill closes over every trading day in each ticker's date range."""
    market = Market(spark, source, settings)
    return market_days.forward_fill_closes(market.closes(), market.rates())


def stale_price_runs(
    spark: SparkSession,
    source: str,
    settings: MarketSettings = BRAZIL,
    min_rows: int = 5,
) -> DataFrame:
    """Find runs of unchanged prices, which can indicate a trading halt or a stale feed."""
    return quotes.find_stale_runs(
        Market(spark, source, settings).daily_quotes(), min_rows
    )


def return_outliers(
    spark: SparkSession,
    source: str,
    settings: MarketSettings = BRAZIL,
    threshold: float = 10.0,
) -> DataFrame:
    """Find returns that are outliers relative to their own ticker's distribution."""
    return quotes.find_return_outliers(
        Market(spark, source, settings).returns(), threshold
    )


def price_spikes(
    spark: SparkSession,
    source: str,
    settings: MarketSettings = BRAZIL,
    factor: float = 3.0,
) -> DataFrame:
    """Find one-day price spikes that revert immediately, and suggest a corrected close."""
    return quotes.find_price_spikes(Market(spark, source, settings).closes(), factor)


def split_audit(
    spark: SparkSession,
    source: str,
    settings: MarketSettings = BRAZIL,
    tolerance: float = 0.1,
) -> DataFrame:
    """Check each announced split against the closes around it, to catch inverted ratios before they are applied."""
    market = Market(spark, source, settings)
    return feeds.audit_splits(market.closes(), market.splits(), tolerance)


def unmatched_tickers(
    spark: SparkSession, source: str, settings: MarketSettings = BRAZIL
) -> DataFrame:
    """List tickers whose quotes are dropped as unlisted, each with its most likely match among listed tickers."""
    market = Market(spark, source, settings)
    return feeds.find_unmatched_tickers(
        filter_from_date(market.feed("quotes_raw"), settings.start),
        market.listed(),
        settings.suffix,
    )


def missing_rate_days(
    spark: SparkSession, source: str, settings: MarketSettings = BRAZIL
) -> DataFrame:
    """List trading days without a valid rate. Each one understates the benchmark return."""
    market = Market(spark, source, settings)
    return feeds.find_missing_rate_days(market.closes(), market.daily_rates())
