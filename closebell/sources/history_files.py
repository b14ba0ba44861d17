"""Parsing for per-ticker CSV downloads. Each input row holds an entire file, including its own header."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closebell.functions.dates import parse_iso_date
from closebell.functions.numbers import parse_number
from closebell.functions.reuse import evaluate_once
from closebell.functions.text import split_csv_line, unquote

HISTORY_COLUMNS = ("file_id", "line_no", "ticker", "date", "close", "volume")

_PARSED_COLUMNS = ("date", "close", "volume")


def parse_history_lines(files: DataFrame) -> DataFrame:
    """Parse each data line into `HISTORY_COLUMNS`, with a ``reason`` and ``rejected_text`` for invalid lines.

    Line numbers start at 1 and count empty lines. The first line is the header, whose names are matched regardless
    of case and order. A line is valid if it has as many cells as the header and a valid date; a close or volume
    that isn't a finite number becomes null. An invalid file produces a single rejected row for its first line.
    """
    lines = F.split(F.coalesce("body", F.lit("")), r"\r?\n|\r\z")
    first_line = F.regexp_extract("body", r"\A\uFEFF?([^\n]*?)\r?(?:\n|\z)", 1)
    header = F.transform(
        split_csv_line(first_line), lambda name: F.lower(unquote(name))
    )
    positions = {
        f"{name}_at": F.array_position("header", name).cast("int")
        for name in _PARSED_COLUMNS
    }
    validated_files = (
        files.withColumn("header", header)
        .withColumns({"n_cells": F.size("header"), **positions})
        .withColumn("file_problem", _file_rejection_reason())
    )

    is_valid_file = F.col("file_problem").isNull()
    lines_df = validated_files.select(
        "file_id",
        "ticker",
        "file_problem",
        "n_cells",
        *positions,
        F.posexplode(F.when(is_valid_file, lines).otherwise(F.array(first_line))).alias(
            "offset", "line"
        ),
    ).filter(~is_valid_file | ((F.col("offset") > 0) & (F.col("line") != "")))

    cells_df = lines_df.withColumn("cells", split_csv_line(F.col("line"))).withColumns(
        {
            f"{name}_cell": unquote(F.get("cells", F.col(f"{name}_at") - 1))
            for name in _PARSED_COLUMNS
        }
    )
    values = F.struct(
        parse_iso_date(F.col("date_cell")).alias("date"),
        parse_number(F.col("close_cell")).alias("close"),
        parse_number(F.col("volume_cell")).alias("volume"),
        (F.size("cells") != F.col("n_cells")).alias("wrong_width"),
    )
    parsed_df = cells_df.withColumn("values", evaluate_once(values)).select(
        "*", "values.*"
    )
    line_reason = F.when(F.col("wrong_width"), "wrong_cell_count").when(
        F.isnull("date"), "unreadable_date"
    )
    reason = F.coalesce("file_problem", line_reason)
    return parsed_df.withColumn("line_no", (F.col("offset") + 1).cast("long")).select(
        *HISTORY_COLUMNS,
        reason.alias("reason"),
        F.when(reason.isNotNull(), F.col("line")).alias("rejected_text"),
    )


def parse_valid_history(files: DataFrame) -> DataFrame:
    """Parse the valid lines of all files into one DataFrame, without deduplicating."""
    return (
        parse_history_lines(files)
        .filter(F.col("reason").isNull())
        .select(*HISTORY_COLUMNS)
    )


def _file_rejection_reason() -> Column:
    return (
        F.when(F.col("ticker").isNull(), "missing_ticker")
        .when(F.col("body").isNull(), "missing_body")
        .when((F.col("date_at") == 0) | (F.col("close_at") == 0), "unknown_header")
    )
