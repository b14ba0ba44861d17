"""Steps that read feeds and write files and tables, one source or sink at a time."""

from pyspark.sql import DataFrame, SparkSession

from closebell.etl.extract import extract, get_staging_area
from closebell.etl.load import load_wide_table, price_rules, quarantine
from closebell.market.prices import with_accumulated_factors
from closebell.market.quotes import replace_nan_with_null
from closebell.market.view import Market
from closebell.operators.validation import TableRules
from closebell.schemas import MARKET_WIDE, REGISTRY
from closebell.settings import BRAZIL, MarketSettings
from closebell.sources.history_files import parse_valid_history
from closebell.sources.warehouse import Warehouse
from closebell.workspace import materialize, resolve_output_dir


def scan_listings(
    spark: SparkSession, source: str, settings: MarketSettings = BRAZIL
) -> DataFrame:
    """Read the market's listings with their tickers, without staging them."""
    return Market(spark, source, settings).dataset("listings")


def scan_profiles(
    spark: SparkSession, source: str, settings: MarketSettings = BRAZIL
) -> DataFrame:
    """Read and flatten successful profile lookups for listed tickers, without staging them."""
    return Market(spark, source, settings).dataset("profiles")


def scan_quotes(
    spark: SparkSession, source: str, settings: MarketSettings = BRAZIL
) -> DataFrame:
    """Read quotes for listed tickers from the start date onward, without staging them."""
    return Market(spark, source, settings).dataset("quotes")


def read_quote_feed(
    spark: SparkSession, source: str, settings: MarketSettings = BRAZIL
) -> DataFrame:
    """Read the full quote feed with the schema's lowercase column names, regardless of their case in the files."""
    return replace_nan_with_null(Market(spark, source, settings).feed("quotes_raw"))


def union_histories(
    spark: SparkSession, source: str, settings: MarketSettings = BRAZIL
) -> DataFrame:
    """Union the valid records from all per-ticker history files, without writing any output."""
    return parse_valid_history(Market(spark, source, settings).feed("history_files"))


def write_staged_dataset(
    spark: SparkSession,
    source: str,
    settings: MarketSettings = BRAZIL,
    output: str | None = None,
    dataset: str = "listings",
) -> DataFrame:
    """Overwrite one staged CSV dataset and read it back."""
    staging = get_staging_area(spark, resolve_output_dir(spark, output))
    staging.write(dataset, Market(spark, source, settings).dataset(dataset))
    return staging.read(dataset)


def read_staged_dataset(
    spark: SparkSession,
    source: str,
    settings: MarketSettings = BRAZIL,
    output: str | None = None,
    dataset: str = "quotes",
) -> DataFrame:
    """Read one staged CSV dataset with its declared schema, staging it first if it is missing from ``output``."""
    output_dir = resolve_output_dir(spark, output)
    staging = get_staging_area(spark, output_dir)
    if not staging.has(dataset):
        extract(Market(spark, source, settings), output_dir, [dataset])
    return staging.read(dataset)


def replace_registry_table(
    spark: SparkSession,
    source: str,
    settings: MarketSettings = BRAZIL,
    output: str | None = None,
    database: str | None = None,
    table: str = "registry",
) -> DataFrame:
    """Overwrite only the registry table, quarantining the row with a missing ticker, and read the table back."""
    output_dir = resolve_output_dir(spark, output)
    validated = materialize(
        TableRules(REGISTRY).with_reason(Market(spark, source, settings).registry())
    )
    quarantine(validated, f"{output_dir}/quarantine/registry")
    warehouse = Warehouse(spark, f"{output_dir}/warehouse", database)
    warehouse.replace(table, validated.filter("reason IS NULL"), REGISTRY)
    return warehouse.read(table, REGISTRY)


def check_price_schema(
    spark: SparkSession, source: str, settings: MarketSettings = BRAZIL
) -> DataFrame:
    """Count nulls and violations for every published price column, including intermediate columns."""
    prices = with_accumulated_factors(Market(spark, source, settings).prices())
    return price_rules(settings.benchmark).count_violations(prices)


def create_documented_table(
    spark: SparkSession,
    source: str,
    settings: MarketSettings = BRAZIL,
    output: str | None = None,
    database: str | None = None,
    table: str = "market_wide",
) -> DataFrame:
    """Create and load the wide table, and return its data dictionary with non-null counts per column.

    Unlike a refresh, this fails if the table exists.
    """
    market = Market(spark, source, settings)
    warehouse = Warehouse(
        spark, f"{resolve_output_dir(spark, output)}/warehouse", database
    )
    warehouse.create(table, MARKET_WIDE)
    load_wide_table(
        warehouse, table, market.registry(), market.prices(), settings.benchmark
    )
    return warehouse.data_dictionary(table)
