"""Published catalog tables with column comments."""

import hashlib
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from closebell.operators.validation import conform_to_schema
from closebell.sources.files import qualify_path
from closebell.sources.staging import CSV_READ_OPTIONS

# Per-format overrides of Spark's defaults, needed to round-trip strings losslessly.
_LOSSLESS_OPTIONS = {"csv": {**CSV_READ_OPTIONS, "multiLine": True, "lineSep": "\n"}}


class Warehouse:
    """A database of tables under one directory, in any format Spark can write, with format-specific ``options``.

    If ``database`` is omitted, the name is derived from the directory path so that a test run in a scratch
    directory can never overwrite a production table.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        database: str | None = None,
        table_format: str = "parquet",
        options: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self.table_format = table_format
        lossless_options = _LOSSLESS_OPTIONS.get(table_format.lower(), {})
        self.options = {
            **lossless_options,
            **(options or {}),
            "partitionOverwriteMode": "static",
        }
        # The catalog would resolve a relative path against its own warehouse directory.
        self.folder = qualify_path(spark, folder)
        self.database = (
            database
            or f"closebell_{hashlib.sha256(self.folder.encode()).hexdigest()[:12]}"
        )

    def qualified(self, table: str) -> str:
        """Return the database-qualified table name."""
        return f"{self.database}.{table}"

    def create(self, table: str, schema: StructType) -> None:
        """Create an empty table with column comments. Fails if the table exists."""
        self._save(
            self.spark.createDataFrame([], schema).limit(0).write.mode("errorifexists"),
            table,
        )

    def replace(
        self,
        table: str,
        df: DataFrame,
        schema: StructType,
        partition_by: Sequence[str] = (),
    ) -> None:
        """Overwrite a whole table. Column comments are reapplied because an overwrite drops them."""
        self._save(
            conform_to_schema(df, schema)
            .write.mode("overwrite")
            .partitionBy(*partition_by),
            table,
        )

    def replace_bucketed(
        self,
        table: str,
        df: DataFrame,
        schema: StructType,
        bucket_key: str,
        sort_key: str,
    ) -> None:
        """Overwrite a table, bucketing by ``bucket_key`` so that later aggregations and joins on it avoid a shuffle.

        Writes one file per shuffle partition, sorted by ``bucket_key`` and then ``sort_key``.
        """
        n_buckets = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        writer = (
            conform_to_schema(df, schema)
            .repartition(n_buckets, bucket_key)
            .write.mode("overwrite")
        )
        self._save(
            writer.bucketBy(n_buckets, bucket_key).sortBy(bucket_key, sort_key), table
        )

    def read(self, table: str, schema: StructType) -> DataFrame:
        """Read a table and restore the schema's column order, since the catalog lists partition columns last."""
        return self.spark.table(self.qualified(table)).select(*schema.names)

    def data_dictionary(self, table: str) -> DataFrame:
        """Return one row per table column with its name, data type, catalog comment and non-null count."""
        df = self.spark.table(self.qualified(table))
        entries = [
            F.struct(
                F.lit(field.name).alias("column_name"),
                F.lit(field.dataType.simpleString()).alias("data_type"),
                F.lit(field.metadata.get("comment"))
                .cast("string")
                .alias("description"),
                F.count(field.name).alias("n_values"),
            )
            for field in df.schema
        ]
        return df.agg(F.array(*entries).alias("entries")).select(F.inline("entries"))

    def _save(self, writer: DataFrameWriter, table: str) -> None:
        self.spark.sql(
            "CREATE DATABASE IF NOT EXISTS IDENTIFIER(:name) LOCATION :folder",
            args={"name": self.database, "folder": self.folder},
        )
        location = f"{self.folder}/{table}"
        writer.saveAsTable(
            self.qualified(table),
            format=self.table_format,
            path=location,
            **self.options,
        )
