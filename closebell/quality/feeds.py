"""Cross-feed consistency checks."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from closebell.functions.dates import is_weekend
from closebell.market.quotes import ticker_date_window
from closebell.operators.joins import asof_join, join_calendar
from closebell.workspace import materialize

# The MAD-to-standard-deviation factor for a normal distribution, and the minimum daily standard deviation we assume.
_MAD_TO_STDDEV = 1.4826
_MIN_DEVIATION = 0.005

# Minimum likelihood ratio between the best and second-best hypotheses for a conclusive verdict.
_CONCLUSIVE_ODDS = 10


def find_unmatched_tickers(
    quotes: DataFrame, listed: DataFrame, suffix: str
) -> DataFrame:
    """Return the unlisted tickers, with the row count and date range of their dropped quotes.

    ``likely_ticker`` is the listed ticker that differs only in case, surrounding spaces or a missing or repeated
    suffix. It is null unless there is exactly one match.
    """
    ticker_stats = quotes.groupBy("ticker").agg(
        F.count("*").alias("n_rows"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )
    unmatched = ticker_stats.join(listed, "ticker", "left_anti").withColumn(
        "symbol", _normalize_symbol(suffix)
    )
    unique_match = F.when(F.count("*") == 1, F.min("ticker"))
    symbol_lookup = listed.groupBy(_normalize_symbol(suffix).alias("symbol")).agg(
        unique_match.alias("likely_ticker")
    )
    return unmatched.join(symbol_lookup, "symbol", "left").drop("symbol")


def find_missing_rate_days(closes: DataFrame, daily_rates: DataFrame) -> DataFrame:
    """Return the quoted weekdays on which the benchmark accrues nothing because its rate is missing or unparseable."""
    quoted_days = (
        closes.filter(~is_weekend(F.col("date")))
        .groupBy("date")
        .agg(F.count("*").alias("n_quoted"))
    )
    rates = daily_rates.select(
        "date", F.isnotnull("daily_variation").alias("is_readable")
    )
    missing = join_calendar(quoted_days, rates, "date", "left").filter(
        ~F.col("is_readable").eqNullSafe(True)
    )
    reason = F.when(F.isnull("is_readable"), "no_rate").otherwise("unreadable_rate")
    return missing.select("date", "n_quoted", reason.alias("reason"))


def audit_splits(
    closes: DataFrame, splits: DataFrame, tolerance: float = 0.1
) -> DataFrame:
    """Check each split against its ``implied_ratio``: the last close before its date over the first on or after it.

    Splits between the same two closes are evaluated together, using the product of their ratios. The ``verdict`` is
    ``confirmed`` if the implied ratio is closest to that product, ``inverted`` if closest to its reciprocal, and
    ``contradicted`` if it is closest to 1 or matches none of them. It is ``inconclusive`` if the ticker is too volatile
    to distinguish the two closest hypotheses, and ``unquoted`` if either close is missing.

    Args:
        tolerance: Log ratios match if they differ by at most this value or four standard deviations of the ticker's
            returns, whichever is larger.
    """
    split_ticker_closes = closes.join(
        splits.select("ticker").distinct(), "ticker", "left_semi"
    )
    intervals = materialize(
        split_ticker_closes.select(
            "ticker",
            "date",
            F.col("date").alias("step"),
            (F.lag("close").over(ticker_date_window()) / F.col("close")).alias(
                "implied_ratio"
            ),
            F.sqrt(F.datediff("date", F.lag("date").over(ticker_date_window()))).alias(
                "root_days"
            ),
        )
    )
    split_intervals = asof_join(splits, intervals, "ticker", "date", forward=True)
    observed = F.log("implied_ratio")
    non_split_intervals = intervals.join(
        split_intervals.select("ticker", "step"), ["ticker", "step"], "left_anti"
    )
    ticker_mad = non_split_intervals.groupBy("ticker").agg(
        F.median(F.abs(observed) / F.col("root_days")).alias("typical")
    )
    stddev = F.greatest(
        _MAD_TO_STDDEV * F.col("typical"), F.lit(_MIN_DEVIATION)
    ) * F.col("root_days")

    announced = F.sum(F.log("ratio")).over(Window.partitionBy("ticker", "step"))
    hypotheses = {
        "confirmed": announced,
        "inverted": -announced,
        "contradicted": F.lit(0.0),
    }
    residuals = (
        F.struct(F.abs(observed - expected).alias("miss"), F.lit(name).alias("name"))
        for name, expected in hypotheses.items()
    )
    best = F.col("ranked")[0]
    second = F.col("ranked")[1]
    verdict = (
        F.when(observed.isNull(), "unquoted")
        .when(best["miss"] > F.greatest(F.lit(tolerance), 4 * stddev), "contradicted")
        .when(
            second["miss"] ** 2 - best["miss"] ** 2
            < 2 * math.log(_CONCLUSIVE_ODDS) * stddev**2,
            "inconclusive",
        )
        .otherwise(best["name"])
    )
    ranked = split_intervals.withColumn(
        "ranked", F.sort_array(F.array(*residuals))
    ).join(ticker_mad, "ticker", "left")
    return ranked.select(*splits.columns, "implied_ratio", verdict.alias("verdict"))


def _normalize_symbol(suffix: str) -> Column:
    return F.regexp_replace(
        F.upper(F.trim("ticker")), rf"(?: *\Q{suffix.upper()}\E)+\z", ""
    )
