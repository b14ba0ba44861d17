"""Incremental table maintenance. Tables missing from ``output`` get an initial load; existing ones are merged into."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closebell.market.listings import filter_feed_to_listed
from closebell.market.prices import format_price_table
from closebell.market.quotes import filter_from_date
from closebell.market.view import Market
from closebell.merges import prices, quotes, registry, versions
from closebell.merges.deliveries import split_by_arrival
from closebell.schemas import QUOTE_VERSIONS
from closebell.settings import BRAZIL, MarketSettings
from closebell.sources.files import write_with_quarantine
from closebell.sources.warehouse import Warehouse
from closebell.workspace import materialize, resolve_output_dir


def merge_quote_revisions(
    spark: SparkSession,
    source: str,
    settings: MarketSettings = BRAZIL,
    output: str | None = None,
    n_deliveries: int = 2,
) -> DataFrame:
    """Merge the change feed into the stored quotes one delivery at a time, quarantining invalid revisions."""
    market = Market(spark, source, settings)
    output_dir = resolve_output_dir(spark, output)
    table = quotes.revised_quotes_table(spark, f"{output_dir}/revised_quotes")
    if table.version() is None:
        table.upsert(quotes.with_initial_revision(market.daily_quotes()))
    for delivery in split_by_arrival(
        _quarantine_invalid_revisions(market, output_dir), "received_at", n_deliveries
    ):
        quotes.merge_revisions(table, delivery)
    return quotes.filter_active(table.read())


def refresh_prices(
    spark: SparkSession,
    source: str,
    settings: MarketSettings = BRAZIL,
    output: str | None = None,
) -> DataFrame:
    """Apply the change feed to the stored prices, recomputing only the affected returns."""
    market = Market(spark, source, settings)
    output_dir = resolve_output_dir(spark, output)
    table = prices.revised_prices_table(spark, f"{output_dir}/revised_prices")
    if table.version() is None:
        table.upsert(
            quotes.with_initial_revision(market.dated_prices()), rebalance=False
        )
    prices.refresh_prices(
        table,
        _quarantine_invalid_revisions(market, output_dir).filter(
            F.col("ticker") != settings.benchmark
        ),
    )
    return format_price_table(quotes.filter_active(table.read()))


def price_restatements(
    spark: SparkSession, source: str, settings: MarketSettings = BRAZIL
) -> DataFrame:
    """Return the rows that `refresh_prices` would change, so that downstream consumers can be notified."""
    market = Market(spark, source, settings)
    validated = quotes.validate_revisions(
        market.feed("quote_revisions"), market.listed(), settings.start
    )
    latest_revisions = quotes.get_latest_revisions(
        validated.filter(F.col("reason").isNull())
    )
    return prices.preview_restatements(
        market.daily_quotes(), materialize(latest_revisions)
    )


def point_in_time_quotes(
    spark: SparkSession,
    source: str,
    settings: MarketSettings = BRAZIL,
    output: str | None = None,
    database: str | None = None,
    table: str = "quote_versions",
) -> DataFrame:
    """Publish every version of each quote with its validity interval, so that past results can be reproduced.

    The table is overwritten on each run. Use `closebell.merges.versions.get_quotes_as_of` for point-in-time reads.
    """
    market = Market(spark, source, settings)
    raw_quotes = filter_feed_to_listed(
        filter_from_date(market.feed("quotes_raw"), settings.start), market.listed()
    )
    validated = quotes.validate_revisions(
        market.feed("quote_revisions"), market.listed(), settings.start
    )
    history = versions.quote_versions(
        raw_quotes, validated.filter(F.col("reason").isNull())
    )
    warehouse = Warehouse(
        spark, f"{resolve_output_dir(spark, output)}/warehouse", database
    )
    warehouse.replace(table, history, QUOTE_VERSIONS)
    return warehouse.read(table, QUOTE_VERSIONS)


def backfill_quotes(
    spark: SparkSession,
    source: str,
    settings: MarketSettings = BRAZIL,
    output: str | None = None,
) -> DataFrame:
    """Backfill the stored quotes with closes from the downloaded files, preserving existing values."""
    market = Market(spark, source, settings)
    table = quotes.backfilled_quotes_table(
        spark, f"{resolve_output_dir(spark, output)}/backfilled_quotes"
    )
    if table.version() is None:
        stored_columns = {
            "volume": F.col("volume").cast("double"),
            "origin": F.lit("stored"),
        }
        table.upsert(market.daily_quotes().withColumns(stored_columns))
    quotes.backfill(table, market.downloaded_closes())
    return table.read()


def upsert_registry(
    spark: SparkSession,
    source: str,
    settings: MarketSettings = BRAZIL,
    output: str | None = None,
    n_deliveries: int = 2,
) -> DataFrame:
    """Upsert new listings and lookups into the registry. Incomplete responses never clear existing values."""
    market = Market(spark, source, settings)
    table = registry.registry_table(
        spark, f"{resolve_output_dir(spark, output)}/current_registry"
    )
    registry.insert_new_listings(table, market.listings())
    for delivery in split_by_arrival(
        materialize(market.profiles()), "fetched_at", n_deliveries
    ):
        registry.merge_lookups(table, delivery)
    return registry.current_registry(table)


def _quarantine_invalid_revisions(market: Market, output_dir: str) -> DataFrame:
    """Quarantine invalid revisions with their rejection reason and return the valid ones."""
    validated = quotes.validate_revisions(
        market.feed("quote_revisions"), market.listed(), market.settings.start
    )
    valid, _ = write_with_quarantine(validated, "reason", f"{output_dir}/revisions")
    return valid
