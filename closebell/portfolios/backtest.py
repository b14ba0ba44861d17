"""Backtest of an equal-weight momentum strategy that holds the assets that beat the benchmark in the previous month.

Only the portfolio value carries over a rebalance, so a month's return and turnover depend only on that month and the
previous one. All months are computed in parallel, and only one row per month is compounded sequentially.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from closebell.functions.dates import month_label, month_start
from closebell.functions.numbers import (
    round_for_comparison,
    factor_to_percent,
    nan_to_null,
)
from closebell.operators.joins import join_calendar
from closebell.workspace import materialize

_STARTING_VALUE = 100


def backtest_winners(
    intervals: DataFrame, daily_rates: DataFrame, cost: float = 0.001
) -> DataFrame:
    """Run the backtest from 100 in cash, returning one row per month from the first interval through the last.

    A holding with no interval in a month keeps its value. The portfolio holds cash when no asset beat the benchmark.
    Cash earns the benchmark rate, or zero in a month without rates. ``turnover`` is the fraction of the portfolio that
    was bought or sold.

    Args:
        intervals: The result of `closebell.analytics.income.holding_intervals`.
        cost: Transaction cost as a fraction of the amount traded.
    """
    month = month_start(F.col("date")).alias("month")
    cash = daily_rates.groupBy(month).agg(
        nan_to_null(F.product(1 + F.col("daily_variation"))).alias("cash_growth")
    )
    assets = intervals.groupBy("ticker", month).agg(F.product("growth").alias("growth"))
    positions = materialize(_build_positions(_with_cash_growth(assets, cash)))
    months = join_calendar(
        _with_cash_growth(_build_month_spine(positions), cash),
        _summarize_rebalances(positions),
        "month",
        "left",
    )

    growth = F.coalesce("held_growth", "cash_growth")
    turnover = F.coalesce("turnover", F.lit(0.0))
    # An unpartitioned window is safe here because there is only one row per month.
    running_window = Window.orderBy("month")
    return months.select(
        month_label(F.col("month")).alias("period"),
        F.zeroifnull("n_holdings").alias("n_holdings"),
        factor_to_percent(growth).alias("gross_return_pct"),
        turnover.alias("turnover"),
        (
            _STARTING_VALUE
            * F.product(growth * (1 - cost * turnover)).over(running_window)
        ).alias("portfolio_value"),
        (_STARTING_VALUE * F.product("cash_growth").over(running_window)).alias(
            "benchmark_value"
        ),
    )


def _with_cash_growth(months: DataFrame, cash: DataFrame) -> DataFrame:
    return join_calendar(months, cash, "month", "left").fillna({"cash_growth": 1.0})


def _build_positions(assets: DataFrame) -> DataFrame:
    """Return ``growth`` (null without intervals) and the ``was_held`` and ``is_chosen`` flags per ticker and month."""
    is_winner = round_for_comparison(F.col("growth")) > round_for_comparison(
        F.col("cash_growth")
    )
    # Explode each winner into two rows: the month it is selected and the following month, when it is held.
    exploded = assets.withColumn(
        "age", F.explode(F.sequence(F.lit(0), is_winner.cast("int")))
    )
    is_current = F.col("age") == 0
    return exploded.groupBy("ticker", F.add_months("month", "age").alias("month")).agg(
        F.max(F.when(is_current, F.col("growth"))).alias("growth"),
        F.bool_or(~is_current).alias("was_held"),
        F.bool_or(is_current & is_winner).alias("is_chosen"),
    )


def _summarize_rebalances(positions: DataFrame) -> DataFrame:
    """Return monthly ``n_holdings`` after rebalancing, ``turnover`` and ``held_growth`` (null if fully in cash)."""
    held_growth = F.when(F.col("was_held"), F.coalesce("growth", F.lit(1.0)))
    totals = positions.groupBy("month").agg(
        F.count_if("is_chosen").alias("n_holdings"), F.sum(held_growth).alias("total")
    )
    old_weight = F.zeroifnull(F.try_divide(held_growth, "total"))
    new_weight = F.zeroifnull(
        F.try_divide(F.col("is_chosen").cast("double"), "n_holdings")
    )
    return (
        join_calendar(positions, totals, "month")
        .groupBy("month", "n_holdings")
        .agg(
            F.sum(F.abs(new_weight - old_weight)).alias("turnover"),
            F.avg(held_growth).alias("held_growth"),
        )
    )


def _build_month_spine(positions: DataFrame) -> DataFrame:
    bounds = positions.filter(F.isnotnull("growth")).agg(
        F.min("month").alias("first"), F.max("month").alias("last")
    )
    max_offset = F.months_between("last", "first").cast("int")
    offsets = bounds.withColumn("age", F.explode(F.sequence(F.lit(0), max_offset)))
    return offsets.select(F.add_months("first", "age").alias("month"))
