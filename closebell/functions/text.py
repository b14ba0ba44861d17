"""String helpers for provider data: null tokens, ticker suffixes and CSV fields."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Strings that represent a missing value in provider files.
NULL_TOKENS = ("", "NA", "N/A", "null", "NaN")

_CSV_FIELD_PATTERN = r'\G( *"(?:[^"]++|"")*+" *|[^,]*+),'


def token_to_null(col_name: str) -> Column:
    """Replace exact matches of `NULL_TOKENS` with null in the given string column or field."""
    return F.expr(f"CASE WHEN {col_name} NOT IN {NULL_TOKENS} THEN {col_name} END")


def symbol_to_ticker(symbol: Column, suffix: str) -> Column:
    """Append the market suffix to a symbol, even if it is already present. Whitespace is not trimmed."""
    return F.concat(symbol, F.lit(suffix))


def split_csv_line(line: Column) -> Column:
    """Split a CSV line into fields, preserving quotes. Commas inside quotes are not treated as delimiters."""
    quote_aware_split = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(_CSV_FIELD_PATTERN), 1
    )
    return F.when(line.contains('"'), quote_aware_split).otherwise(F.split(line, ","))


def unquote(cell: Column) -> Column:
    """Strip surrounding spaces and enclosing quotes from a CSV field."""
    trimmed = F.trim(cell)
    return F.when(
        trimmed.startswith('"'),
        F.trim(F.regexp_replace(trimmed, r'(?s)\A"(.*)"\z', "$1")),
    ).otherwise(trimmed)


def words(text: Column) -> Column:
    """Tokenize text in any script into uppercase words. Uppercasing makes the German sharp s match SS."""
    return F.regexp_extract_all(F.upper(text), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0)
