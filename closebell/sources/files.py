"""Path and I/O helpers for any Hadoop-compatible file system."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closebell.operators.ordering import with_position
from closebell.workspace import resolve_hadoop_path


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a directory's direct children, or an empty list if it doesn't exist."""
    file_system, path = resolve_hadoop_path(spark, folder)
    if not file_system.exists(path):
        return []
    return sorted(status.getPath().getName() for status in file_system.listStatus(path))


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists at the location."""
    file_system, path = resolve_hadoop_path(spark, location)
    return file_system.exists(path)


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path, as a Spark reader or writer would resolve it."""
    file_system, path = resolve_hadoop_path(spark, location)
    return file_system.makeQualified(path).toString()


def resolve_path(spark: SparkSession, folder: str, location: str) -> str:
    """Resolve a relative ``location`` against ``folder``. Absolute paths are returned unchanged."""
    _, path = resolve_hadoop_path(spark, location)
    return location if path.isAbsolute() else f"{folder}/{location}"


def is_folder(spark: SparkSession, location: str) -> bool:
    """Return whether the location is a directory. The location must exist."""
    file_system, path = resolve_hadoop_path(spark, location)
    return file_system.getFileStatus(path).isDirectory()


def size_in_bytes(spark: SparkSession, location: str) -> int:
    """Return the size of a file, or the total size of all files under a directory."""
    file_system, path = resolve_hadoop_path(spark, location)
    return file_system.getContentSummary(path).getLength()


def with_arrival_order(scan_df: DataFrame) -> DataFrame:
    """Add a ``src_seq`` row number to a file scan, ordered by file path and then by position in the file."""
    order_columns = {
        "_file": F.col("_metadata.file_path"),
        "_block": F.col("_metadata.file_block_start"),
        "_line": F.monotonically_increasing_id(),
    }
    numbered_df = with_position(scan_df.withColumns(order_columns), list(order_columns))
    return numbered_df.select(F.col("position").alias("src_seq"), *scan_df.columns)


def write_report(df: DataFrame, folder: str) -> None:
    """Write a side output, such as quarantined or duplicate rows, overwriting the previous run's."""
    df.write.mode("overwrite").parquet(folder)


def write_with_quarantine(
    df: DataFrame, reason_column: str, folder: str
) -> tuple[DataFrame, DataFrame]:
    """Write each row to the ``status=clean`` partition, or to ``status=quarantined`` if ``reason_column`` isn't null.

    A single job writes both partitions, so each row ends up in exactly one. Returns the clean and quarantined
    DataFrames, read back from storage.
    """
    labeled_df = df.withColumn(
        "status",
        F.when(F.col(reason_column).isNull(), "clean").otherwise("quarantined"),
    )
    labeled_df.write.mode("overwrite").option(
        "partitionOverwriteMode", "static"
    ).partitionBy("status").parquet(folder)
    stored_df = df.sparkSession.read.schema(labeled_df.schema).parquet(folder)
    is_clean = F.col("status") == "clean"
    return stored_df.filter(is_clean).drop("status", reason_column), stored_df.filter(
        ~is_clean
    ).drop("status")
