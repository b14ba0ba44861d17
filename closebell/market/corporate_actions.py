"""Validate and deduplicate dividends and stock splits."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebell.functions.numbers import is_positive_finite
from closebell.market.quotes import QUOTE_KEY
from closebell.operators.duplicates import first_per_key


def valid_payments(dividends_raw: DataFrame) -> DataFrame:
    """Return deduplicated positive cash payments. Different amounts on the same day are all kept."""
    return (
        dividends_raw.select("ticker", "date", "amount")
        .dropna()
        .filter(F.col("amount") > 0)
        .distinct()
    )


def valid_splits(splits_raw: DataFrame) -> DataFrame:
    """Return the first split with a positive, finite ``ratio`` (new shares to old) for each ticker and date."""
    valid_df = splits_raw.dropna(subset=list(QUOTE_KEY)).filter(
        is_positive_finite(F.col("ratio"))
    )
    return first_per_key(valid_df, QUOTE_KEY).select("ticker", "date", "ratio")


def aggregate_daily_payments(payments: DataFrame) -> DataFrame:
    """Aggregate payments by ticker and date into ``amount`` and ``n_payments`` to avoid skew from hot tickers."""
    return payments.groupBy("ticker", "date").agg(
        F.sum("amount").alias("amount"), F.count("*").alias("n_payments")
    )
