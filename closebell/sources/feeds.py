"""Readers for the raw provider feeds in the source directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from closebell.schemas import FEED_SCHEMAS
from closebell.sources.files import exists, with_arrival_order


def feed_path(source: str, feed: str) -> str:
    """Return the path to a feed's Parquet file or directory."""
    return f"{source}/{feed}.parquet"


def read_feed(spark: SparkSession, source: str, feed: str) -> DataFrame:
    """Read a feed with its declared schema.

    Column names are matched case-insensitively and returned in lowercase. Undeclared columns are never read.
    """
    return spark.read.schema(FEED_SCHEMAS[feed]).parquet(feed_path(source, feed))


def read_rate_feed(spark: SparkSession, source: str) -> DataFrame:
    """Read the rate feed from the first available format: JSON Lines, JSON documents or Parquet."""
    for file_name, reader in (
        ("rates_raw.jsonl", read_rate_records),
        ("rates_raw.json", read_rate_documents),
    ):
        if exists(spark, f"{source}/{file_name}"):
            return reader(spark, f"{source}/{file_name}")
    return read_feed(spark, source, "rates_raw")


def read_rate_records(spark: SparkSession, path: str) -> DataFrame:
    """Read rates from JSON Lines, where each record includes its ``src_seq``.

    ``valor`` is declared as a string because a quoted number would fail to parse as a double.
    """
    return spark.read.schema(FEED_SCHEMAS["rates_raw"]).json(path, mode="FAILFAST")


def read_rate_documents(spark: SparkSession, path: str) -> DataFrame:
    """Read rates in the central bank's format (one JSON array per file) and assign ``src_seq``."""
    source_schema = StructType(
        [field for field in FEED_SCHEMAS["rates_raw"] if field.name != "src_seq"]
    )
    return with_arrival_order(
        spark.read.schema(source_schema).json(path, multiLine=True, mode="FAILFAST")
    )
