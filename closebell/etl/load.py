"""Validate the registry and prices and publish them to the warehouse."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from closebell.market.prices import with_accumulated_factors
from closebell.market.registry import with_company_fields
from closebell.operators.validation import RejectedRowsError, TableRules
from closebell.schemas import MARKET_WIDE, PRICES, REGISTRY
from closebell.sources.files import write_report
from closebell.sources.warehouse import Warehouse
from closebell.workspace import materialize_with_metrics, run_concurrently


@dataclass(frozen=True)
class PublishedTables:
    """The outputs of a load, read back from storage. Quarantined rows include a ``reason`` column."""

    registry: DataFrame
    prices: DataFrame
    quarantined_registry: DataFrame
    quarantined_prices: DataFrame


def price_rules(benchmark: str, schema: StructType = PRICES) -> TableRules:
    """Return validation rules for a price table. Only the benchmark may have a null close, because it is a rate."""
    return TableRules(schema, exemptions={"close": F.col("ticker") == benchmark})


def load(
    warehouse: Warehouse,
    registry: DataFrame,
    prices: DataFrame,
    folder: str,
    benchmark: str,
    registry_table: str = "registry",
    prices_table: str = "prices",
    strict: bool = False,
    is_staged: bool = False,
) -> PublishedTables:
    """Overwrite the registry and price tables, and quarantine rows that are missing a required value.

    Both inputs are fully computed and validated before either table is written, so bad input leaves the existing
    tables intact. Quarantined prices keep their source values but omit returns, which would need a second full pass.

    Args:
        is_staged: Whether the input has already been fully read. If so, it is only materialized again when ``strict``.

    Raises:
        SchemaMismatchError: If a declared column is missing or has the wrong type.
        RejectedRowsError: If ``strict`` is set and any row is missing a required value.
    """
    spark = warehouse.spark
    registry = TableRules(REGISTRY).with_reason(registry)
    prices = price_rules(benchmark).with_reason(with_accumulated_factors(prices))
    if strict or not is_staged:
        (registry, n_rejected_listings), (prices, n_rejected_prices) = run_concurrently(
            spark, partial(_count_rejected, registry), partial(_count_rejected, prices)
        )
        if strict and (n_rejected_listings or n_rejected_prices):
            raise RejectedRowsError(
                f"{n_rejected_listings} registry rows and {n_rejected_prices} price rows lack a required value."
            )

    source_prices = prices.select("date", "ticker", "close", "volume", "reason")
    return PublishedTables(
        *run_concurrently(
            spark,
            partial(_publish_table, warehouse, registry_table, registry, REGISTRY, []),
            partial(_publish_table, warehouse, prices_table, prices, PRICES, ["year"]),
            partial(quarantine, registry, f"{folder}/quarantine/registry"),
            partial(quarantine, source_prices, f"{folder}/quarantine/prices"),
        )
    )


def quarantine(checked: DataFrame, folder: str) -> DataFrame:
    """Write rows with a rejection ``reason`` to ``folder`` and read them back."""
    write_report(checked.filter(F.col("reason").isNotNull()), folder)
    return checked.sparkSession.read.schema(checked.schema).parquet(folder)


def load_wide_table(
    warehouse: Warehouse,
    table: str,
    registry: DataFrame,
    prices: DataFrame,
    benchmark: str,
) -> DataFrame:
    """Overwrite the denormalized table of valid prices left-joined to the registry, and read it back."""
    valid_prices = (
        price_rules(benchmark)
        .with_reason(with_accumulated_factors(prices))
        .filter(F.col("reason").isNull())
    )
    warehouse.replace(
        table, valid_prices.join(registry, "ticker", "left"), MARKET_WIDE, ["year"]
    )
    return warehouse.read(table, MARKET_WIDE)


def enrich_prices(published: PublishedTables) -> DataFrame:
    """Return all published prices and returns, with company names and sector from the registry where available."""
    return_cols = (
        "daily_variation",
        "month_accumulated_factor",
        "year_accumulated_factor",
    )
    company_cols = "name", "full_name", "sector"
    enriched_df = with_company_fields(
        published.prices, published.registry, *company_cols
    )
    return enriched_df.select(
        "date", "ticker", "close", "volume", *return_cols, *company_cols
    )


def summarize_load(published: PublishedTables) -> DataFrame:
    """Return loaded and quarantined counts, date range and latest values for each ticker in either published table."""
    is_valid = F.col("reason").isNull()
    valid_date = F.when(is_valid, F.col("date").cast("date"))
    ticker_stats = (
        published.prices.unionByName(
            published.quarantined_prices, allowMissingColumns=True
        )
        .groupBy("ticker")
        .agg(
            F.count_if(is_valid).alias("n_prices"),
            F.count_if(~is_valid).alias("n_quarantined"),
            F.min(valid_date).cast("string").alias("first_date"),
            F.max(valid_date).cast("string").alias("last_date"),
            F.max_by("close", valid_date).alias("last_close"),
            F.max_by("year_accumulated_variation", valid_date).alias(
                "year_accumulated_variation"
            ),
        )
    )
    companies = published.registry.select(
        "ticker", F.lit(True).alias("in_registry"), "name", "sector"
    )
    fill_values = {"in_registry": False, "n_prices": 0, "n_quarantined": 0}
    summary = companies.join(ticker_stats, "ticker", "full").fillna(fill_values)
    return summary.filter(F.col("in_registry") | (F.col("n_prices") > 0))


def _count_rejected(checked: DataFrame) -> tuple[DataFrame, int]:
    materialized_df, metrics = materialize_with_metrics(
        checked, n_rejected=F.count("reason")
    )
    return materialized_df, metrics["n_rejected"]


def _publish_table(
    warehouse: Warehouse,
    table: str,
    checked: DataFrame,
    schema: StructType,
    partition_by: list[str],
) -> DataFrame:
    warehouse.replace(
        table, checked.filter(F.col("reason").isNull()), schema, partition_by
    )
    return warehouse.read(table, schema)
