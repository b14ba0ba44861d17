"""Full refresh jobs: the end-to-end ETL, its individual stages, and table and file publishing."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closebell.etl.extract import reconcile_row_counts, extract, get_staging_area
from closebell.etl.load import (
    load,
    load_wide_table,
    enrich_prices,
    price_rules,
    summarize_load,
)
from closebell.etl.report import SECTOR_QUESTIONS, publish_report
from closebell.etl.transform import transform, transform_prices, transform_registry
from closebell.functions.dates import day_label
from closebell.market.prices import with_accumulated_factors, with_returns
from closebell.market.quotes import BAR_PRICES
from closebell.market.view import Market
from closebell.operators.ordering import in_ranges, with_position
from closebell.operators.validation import TableRules
from closebell.schemas import DAILY_QUOTES, REGISTRY, REPORTED_PRICES, STAGED_SCHEMAS
from closebell.settings import BRAZIL, MarketSettings
from closebell.sources.files import resolve_path
from closebell.sources.foreign_csv import ForeignFiles
from closebell.sources.staging import read_csv, write_csv
from closebell.sources.warehouse import Warehouse
from closebell.workspace import materialize, resolve_output_dir


def stage_rates(
    spark: SparkSession,
    source: str,
    settings: MarketSettings = BRAZIL,
    output: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Stage benchmark rates as CSV. Rows without a parseable date are quarantined, or fail the run if ``strict``."""
    return extract(
        Market(spark, source, settings),
        resolve_output_dir(spark, output),
        ["rates"],
        strict,
    ).read("rates")


def stage_listings(
    spark: SparkSession,
    source: str,
    settings: MarketSettings = BRAZIL,
    output: str | None = None,
) -> DataFrame:
    """Stage the market's listings and their tickers as CSV, preserving the provider's spelling of names."""
    return extract(
        Market(spark, source, settings), resolve_output_dir(spark, output), ["listings"]
    ).read("listings")


def stage_profiles(
    spark: SparkSession,
    source: str,
    settings: MarketSettings = BRAZIL,
    output: str | None = None,
) -> DataFrame:
    """Stage company profile lookup results as CSV. Failed lookups are reported without failing the run."""
    return extract(
        Market(spark, source, settings), resolve_output_dir(spark, output), ["profiles"]
    ).read("profiles")


def stage_quotes(
    spark: SparkSession,
    source: str,
    settings: MarketSettings = BRAZIL,
    output: str | None = None,
) -> DataFrame:
    """Stage the market's closes and volumes as CSV. Duplicates are retained so the next stage can report them."""
    return extract(
        Market(spark, source, settings), resolve_output_dir(spark, output), ["quotes"]
    ).read("quotes")


def extract_stage(
    spark: SparkSession,
    source: str,
    settings: MarketSettings = BRAZIL,
    output: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Stage all four CSV datasets and reconcile their row counts against the source feeds to detect dropped rows."""
    market = Market(spark, source, settings)
    return reconcile_row_counts(
        market, extract(market, resolve_output_dir(spark, output), strict=strict)
    )


def build_registry(
    spark: SparkSession,
    source: str,
    settings: MarketSettings = BRAZIL,
    output: str | None = None,
) -> DataFrame:
    """Build the registry via staged files, joining each ticker's first listing to its first profile."""
    output_dir = resolve_output_dir(spark, output)
    return transform_registry(
        extract(Market(spark, source, settings), output_dir, ["listings", "profiles"]),
        output_dir,
    )


def build_prices(
    spark: SparkSession,
    source: str,
    settings: MarketSettings = BRAZIL,
    output: str | None = None,
) -> DataFrame:
    """Build the prices table via staged files: one row per ticker and date, with cumulative returns."""
    output_dir = resolve_output_dir(spark, output)
    staging = extract(Market(spark, source, settings), output_dir, ["quotes", "rates"])
    return transform_prices(staging, output_dir, settings.benchmark)


def schema_violations(
    spark: SparkSession, source: str, settings: MarketSettings = BRAZIL
) -> DataFrame:
    """Count nulls and required-value violations for each reported column, without loading any tables."""
    market = Market(spark, source, settings)
    registry_violations = TableRules(REGISTRY).count_violations(market.registry())
    prices = with_accumulated_factors(market.prices())
    price_violations = price_rules(
        settings.benchmark, REPORTED_PRICES
    ).count_violations(prices)
    return registry_violations.select(
        F.lit("registry").alias("table_name"), "*"
    ).unionByName(price_violations.select(F.lit("prices").alias("table_name"), "*"))


def load_tables(
    spark: SparkSession,
    source: str,
    settings: MarketSettings = BRAZIL,
    output: str | None = None,
    database: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Publish the registry and prices tables directly from the feeds, and return the published prices."""
    market = Market(spark, source, settings)
    output_dir = resolve_output_dir(spark, output)
    warehouse = Warehouse(spark, f"{output_dir}/warehouse", database)
    return load(
        warehouse,
        market.registry(),
        market.prices(),
        output_dir,
        settings.benchmark,
        strict=strict,
    ).prices


def run_etl(
    spark: SparkSession,
    source: str,
    settings: MarketSettings = BRAZIL,
    output: str | None = None,
    warehouse_dir: str | None = None,
    database: str | None = None,
    registry_table: str = "registry",
    prices_table: str = "prices",
    table_format: str = "parquet",
    strict: bool = False,
    keep_staged: bool = False,
) -> DataFrame:
    """Run the full ETL pipeline and return a per-ticker summary of the published data.

    Tables are written to ``warehouse_dir``, by default under ``output``. A ``strict`` run fails on invalid rows instead
    of quarantining them. Rerunning after a failure at any stage produces the same tables as an uninterrupted run.
    If the failure occurred after extraction, ``keep_staged`` skips datasets that are already fully staged.
    """
    output_dir = resolve_output_dir(spark, output)
    to_stage = [
        name
        for name in STAGED_SCHEMAS
        if not (keep_staged and get_staging_area(spark, output_dir).has(name))
    ]
    staging = extract(Market(spark, source, settings), output_dir, to_stage, strict)
    warehouse = Warehouse(
        spark, warehouse_dir or f"{output_dir}/warehouse", database, table_format
    )
    registry, prices = transform(staging, output_dir, settings.benchmark)
    tables = registry_table, prices_table
    published = load(
        warehouse,
        registry,
        prices,
        output_dir,
        settings.benchmark,
        *tables,
        strict=strict,
        is_staged=True,
    )
    return summarize_load(published)


def answer_from_warehouse(
    spark: SparkSession,
    source: str,
    settings: MarketSettings = BRAZIL,
    output: str | None = None,
    database: str | None = None,
    year: int | None = None,
    sector_measures: tuple[str, ...] = tuple(SECTOR_QUESTIONS),
    report_table: str = "answers",
) -> DataFrame:
    """Publish a report on a year's best and worst assets, benchmark outperformers, sectors, and the top dividend payer.

    The report reads only the published tables and the dividends. `run_etl` loads the tables first, unless the
    settings specify both ``published_registry`` and ``published_prices``.
    """
    output_dir = resolve_output_dir(spark, output)
    warehouse = Warehouse(spark, f"{output_dir}/warehouse", database)
    tables = settings.published_registry, settings.published_prices
    if not any(tables):
        run_etl(spark, source, settings, output_dir, database=database)
        tables = warehouse.qualified("registry"), warehouse.qualified("prices")
    elif not all(tables):
        raise ValueError("Name both published tables, or neither.")
    payments = Market(spark, source, settings).payments()
    year = year or settings.start.year
    return publish_report(
        warehouse,
        *tables,
        payments,
        year,
        settings.benchmark,
        sector_measures,
        report_table,
    )


def load_csv_files(
    spark: SparkSession,
    source: str,
    settings: MarketSettings = BRAZIL,
    output: str | None = None,
    database: str | None = None,
    rates: str = "rates.csv",
    listings: str = "listings.csv",
    profiles: str = "profiles.csv",
    quotes: str = "quotes.csv",
    registry_table: str = "registry",
    prices_table: str = "prices",
    table_format: str = "parquet",
    table_options: dict | None = None,
    strict: bool = False,
) -> DataFrame:
    """Transform and load four externally extracted CSV files, and return the published prices with asset names.

    Relative paths are resolved against ``source``. Deduplication keeps the first row in file order. An invalid header
    or a malformed record fails the run before either table is modified.
    """
    output_dir = resolve_output_dir(spark, output)
    paths = {
        "rates": rates,
        "listings": listings,
        "profiles": profiles,
        "quotes": quotes,
    }
    files = ForeignFiles(
        spark,
        {dataset: resolve_path(spark, source, path) for dataset, path in paths.items()},
    )
    warehouse = Warehouse(
        spark, f"{output_dir}/warehouse", database, table_format, table_options
    )
    registry, prices = transform(files, output_dir, settings.benchmark)
    dfs = (materialize(registry), prices)
    tables = (registry_table, prices_table)
    return enrich_prices(
        load(
            warehouse,
            *dfs,
            output_dir,
            settings.benchmark,
            *tables,
            strict=strict,
            is_staged=True,
        )
    )


def market_wide_view(
    spark: SparkSession,
    source: str,
    settings: MarketSettings = BRAZIL,
    output: str | None = None,
    database: str | None = None,
    table: str = "market_wide",
) -> DataFrame:
    """Publish prices and registry as one documented, denormalized table for tools that don't support joins."""
    market = Market(spark, source, settings)
    warehouse = Warehouse(
        spark, f"{resolve_output_dir(spark, output)}/warehouse", database
    )
    return load_wide_table(
        warehouse, table, market.registry(), market.prices(), settings.benchmark
    )


def store_daily_quotes(
    spark: SparkSession,
    source: str,
    settings: MarketSettings = BRAZIL,
    output: str | None = None,
    database: str | None = None,
    table: str = "daily_quotes",
) -> DataFrame:
    """Publish daily quotes bucketed by ticker. Jobs that use this table as ``daily_table`` avoid two shuffles."""
    daily_quotes = Market(
        spark, source, replace(settings, daily_table=None)
    ).daily_quotes(BAR_PRICES)
    warehouse = Warehouse(
        spark, f"{resolve_output_dir(spark, output)}/warehouse", database
    )
    warehouse.replace_bucketed(table, daily_quotes, DAILY_QUOTES, "ticker", "date")
    return warehouse.read(table, DAILY_QUOTES)


def export_sorted_prices(
    spark: SparkSession,
    source: str,
    settings: MarketSettings = BRAZIL,
    output: str | None = None,
) -> DataFrame:
    """Export prices to CSV with row numbers, globally sorted by ticker and date when files are read in name order."""
    # Range-partition by ticker so the return calculation and the output ordering share one shuffle.
    daily_prices = Market(spark, source, settings).daily_rows(in_ranges)
    prices = with_returns(daily_prices, settings.benchmark).select(
        "ticker", "date", "close", "daily_variation"
    )
    ordered = with_position(prices, ["ticker", "date"], is_ranged=True).withColumn(
        "date", day_label(F.col("date"))
    )
    numbered = ordered.select(F.col("position").alias("row_no"), *prices.columns)
    export_dir = f"{resolve_output_dir(spark, output)}/export"
    write_csv(numbered, export_dir)
    return read_csv(spark, export_dir, numbered.schema)
