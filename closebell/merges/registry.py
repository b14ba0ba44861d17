"""Merging new company lookups into a stored registry, field by field."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from closebell.market.listings import LISTING_FIELDS
from closebell.market.profiles import COMPANY_FIELDS
from closebell.operators.duplicates import first_per_key
from closebell.sources.keyed_table import KeyedTable

# A value with its lookup's fetch time and sequence number. The field order makes newer values compare greater.
_TIMESTAMPED_VALUE_TYPE = "struct<fetched_at:timestamp_ntz,src_seq:bigint,value:string>"
_LOOKUP_COLUMN_TYPES = {
    **dict.fromkeys(COMPANY_FIELDS, _TIMESTAMPED_VALUE_TYPE),
    "refreshed_at": "timestamp_ntz",
}


def registry_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Return a registry table with timestamped company fields, so late-arriving data cannot overwrite newer values."""
    columns = {**dict.fromkeys(LISTING_FIELDS, "string"), **_LOOKUP_COLUMN_TYPES}
    return KeyedTable(
        spark,
        folder,
        ", ".join(f"{name} {dtype}" for name, dtype in columns.items()),
        ["ticker"],
    )


def insert_new_listings(table: KeyedTable, listings: DataFrame) -> None:
    """Insert the first listing of each ticker missing from a `registry_table`, with null company fields."""
    inserts = first_per_key(listings.filter(F.col("ticker").isNotNull()), ["ticker"])
    if table.version() is not None:
        inserts = inserts.join(table.read(), "ticker", "left_anti")
    table.upsert(
        inserts.withColumns(
            {
                name: F.lit(None).cast(dtype)
                for name, dtype in _LOOKUP_COLUMN_TYPES.items()
            }
        )
    )


def merge_lookups(table: KeyedTable, profiles: DataFrame) -> None:
    """Update each company field to its latest non-null value. Lookups never clear a value or insert a ticker."""
    latest_values = [
        F.max(_timestamped_value(name)).alias(name) for name in COMPANY_FIELDS
    ]
    latest_profile = F.struct(*latest_values, F.max("fetched_at").alias("refreshed_at"))
    updates = profiles.groupBy("ticker").agg(latest_profile.alias("new"))
    merged = F.struct(
        *(F.greatest(name, f"new.{name}").alias(name) for name in _LOOKUP_COLUMN_TYPES)
    )
    joined = table.read().join(updates, "ticker").withColumn("merged", merged)
    table.upsert(
        joined.filter(F.col("merged") != F.struct(*_LOOKUP_COLUMN_TYPES)).select(
            *LISTING_FIELDS, "merged.*"
        )
    )


def current_registry(table: KeyedTable) -> DataFrame:
    """Return the registry with company fields unwrapped to plain values, and each ticker's ``refreshed_at``."""
    values = [F.col(name)["value"].alias(name) for name in COMPANY_FIELDS]
    return table.read().select(*LISTING_FIELDS, *values, "refreshed_at")


def _timestamped_value(name: str) -> Column:
    return F.when(
        F.col(name).isNotNull(),
        F.struct("fetched_at", "src_seq", F.col(name).alias("value")),
    )
