"""The benchmark interest rate, modeled as a ticker so that it shares the compounding logic used for assets."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebell.functions.dates import parse_dmy_date
from closebell.functions.numbers import parse_number, percent_to_fraction
from closebell.settings import MarketSettings


def parse_rates(rates_raw: DataFrame, benchmark: str) -> DataFrame:
    """Add ``date``, ``ticker`` and ``daily_variation`` to the raw rows. Unparseable values become null.

    The feed provides ``data`` as day/month/year and ``valor`` in percent per day.
    """
    return rates_raw.withColumns(
        {
            "date": parse_dmy_date(F.col("data")),
            "ticker": F.lit(benchmark),
            "daily_variation": percent_to_fraction(parse_number(F.col("valor"))),
        }
    )


def normalize_rates(rates_raw: DataFrame, settings: MarketSettings) -> DataFrame:
    """Return parsed benchmark rates dated on or after ``settings.rates_start``, including duplicates."""
    parsed = parse_rates(rates_raw, settings.benchmark)
    return parsed.filter(F.col("date") >= settings.rates_start).select(
        "src_seq", "date", "ticker", "daily_variation"
    )


def find_undated_rates(rates_raw: DataFrame) -> DataFrame:
    """Return the raw rows whose date is missing or unparseable, with a ``reason``."""
    reason = F.when(F.col("data").isNull(), "missing_date").otherwise("unreadable_date")
    return rates_raw.filter(parse_dmy_date(F.col("data")).isNull()).withColumn(
        "reason", reason
    )
