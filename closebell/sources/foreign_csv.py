"""Parallel reader for externally produced CSV files, including those with multiline quoted values.

Spark's multiline CSV reader uses a single task per file. Because embedded quotes are escaped by doubling, a line ends
inside a value if and only if the file's cumulative quote count is odd. Per-split counts are therefore enough to find
record boundaries.
"""

import csv
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from closebell.functions.text import token_to_null
from closebell.operators.validation import RejectedRowsError, SchemaMismatchError
from closebell.schemas import STAGED_SCHEMAS
from closebell.sources.staging import CSV_READ_OPTIONS
from closebell.workspace import materialize_as_table, materialize_for_join

# monotonically_increasing_id() stores the row number within a partition in its lower 33 bits.
_LINES_PER_SPLIT = 2**33
_SPLIT_KEY = ["file", "offset"]


@dataclass(frozen=True)
class ForeignFiles:
    """Reads ``rates``, ``listings``, ``profiles`` and ``quotes`` from ``paths``, with `StagingArea`'s read interface."""

    spark: SparkSession
    paths: Mapping[str, str]

    def read(self, dataset: str) -> DataFrame:
        """Read a dataset with its declared schema."""
        return read_external_csv(self.spark, self.paths[dataset], dataset)


def read_external_csv(spark: SparkSession, path: str, dataset: str) -> DataFrame:
    """Read a CSV file or directory with a staged dataset's schema. A malformed record fails the query.

    External files have no ``src_seq``, so an increasing, non-consecutive one is assigned in file path and line order.
    Accepts LF or CRLF line endings, null tokens in any column, and integers formatted as ``1200.0``.

    Raises:
        SchemaMismatchError: If a header doesn't list the dataset's columns in order (case-insensitive).
        RejectedRowsError: If a file has unbalanced quotes.
    """
    fields = [field for field in STAGED_SCHEMAS[dataset] if field.name != "src_seq"]
    columns = [field.name for field in fields]
    raw_ddl = ", ".join(f"{name} string" for name in columns)
    options = {
        name: str(value)
        for name, value in {**CSV_READ_OPTIONS, "mode": "FAILFAST"}.items()
    }
    raw_df = _read_records(spark, path, columns).select(
        "src_seq", F.inline(F.array(F.from_csv("text", raw_ddl, options)))
    )
    long_columns = [field.name for field in fields if field.dataType == LongType()]
    return (
        raw_df.withColumns({name: token_to_null(name) for name in columns})
        .withColumns({name: F.col(name).cast("decimal(20,0)") for name in long_columns})
        .withColumns(
            {field.name: F.col(field.name).cast(field.dataType) for field in fields}
        )
    )


def _read_records(
    spark: SparkSession, path: str, expected_columns: list[str]
) -> DataFrame:
    """Validate quoting and headers, then return the ``src_seq`` and ``text`` of each data record."""
    lines = _materialize_lines(spark, path)
    splits, metrics = materialize_for_join(
        _summarize_splits(lines),
        headers=F.collect_set("header"),
        n_odd=F.sum("n_odd"),
        is_unclosed=F.bool_or("is_unclosed"),
    )
    if metrics["is_unclosed"]:
        raise RejectedRowsError(f"{path} ends inside an unclosed quote.")
    for header in metrics["headers"]:
        if next(csv.reader(header.lower().splitlines()), []) != expected_columns:
            raise SchemaMismatchError(
                f"The header of {path} should be {','.join(expected_columns)}, but is {header!r}."
            )

    body = lines.join(splits, _SPLIT_KEY).filter(
        (F.col("offset") > 0) | (F.col("line") > F.col("first_line"))
    )
    body = body.withColumn(
        "src_seq",
        F.col("split_no") * _LINES_PER_SPLIT + (F.col("line") - F.col("first_line")),
    )
    records = _merge_multiline_records(body) if metrics["n_odd"] else body
    return records.select("src_seq", F.rtrim("text", F.lit("\r")).alias("text")).filter(
        F.col("text") != ""
    )


def _materialize_lines(spark: SparkSession, path: str) -> DataFrame:
    """Materialize each line with its split and position, since a second scan might split the files differently."""
    n_quotes = F.octet_length("value") - F.octet_length(F.replace("value", F.lit('"')))
    lines = spark.read.text(path, lineSep="\n").select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("offset"),
        F.monotonically_increasing_id().alias("line"),
        F.col("value").alias("text"),
        (n_quotes % 2).alias("odd"),
    )
    return materialize_as_table(lines, "zstd")


def _summarize_splits(lines: DataFrame) -> DataFrame:
    """Return each split's index, header (if any), and number of lines with an odd quote count in and before it."""
    # Aggregate separately from the headers so that counting over all lines doesn't require a sort.
    counts = lines.groupBy(*_SPLIT_KEY).agg(
        F.min("line").alias("first_line"), F.sum("odd").alias("n_odd")
    )
    is_first_split = F.col("offset") == 0
    header_ids = F.broadcast(
        counts.filter(is_first_split).select(F.col("first_line").alias("line"))
    )
    headers = (
        lines.filter(is_first_split)
        .join(header_ids, "line", "left_semi")
        .select(*_SPLIT_KEY, F.col("text").alias("header"))
    )
    splits = counts.join(headers, _SPLIT_KEY, "left")
    # These windows are cheap because they process only one row per split.
    file_window = Window.partitionBy("file")
    return splits.withColumns(
        {
            "split_no": F.row_number().over(Window.orderBy(*_SPLIT_KEY)).cast("long")
            - 1,
            "n_odd_before": F.sum("n_odd").over(file_window.orderBy("offset"))
            - F.col("n_odd"),
            "is_unclosed": F.sum("n_odd").over(file_window) % 2 == 1,
        }
    )


def _merge_multiline_records(lines: DataFrame) -> DataFrame:
    """Reassemble multiline records. Each starts at a line with an odd quote count and ends at the next such line."""
    running_odd_count = F.col("n_odd_before") + F.sum("odd").over(
        Window.partitionBy(*_SPLIT_KEY).orderBy("line")
    )
    counted_df = lines.withColumn("n", running_odd_count)
    is_multiline = (F.col("odd") == 1) | (F.col("n") % 2 == 1)
    record_id = F.when(is_multiline, -F.ceil(F.col("n") / 2)).otherwise(
        F.col("src_seq")
    )
    sorted_lines = F.sort_array(F.collect_list(F.struct("src_seq", "text")))
    return counted_df.groupBy("file", record_id).agg(
        F.min("src_seq").alias("src_seq"),
        F.array_join(sorted_lines["text"], "\n").alias("text"),
    )
