"""Compounded monthly and yearly returns, and benchmark comparisons.

``variations`` has one row per ticker and date with a ``daily_variation``. ``monthly`` and ``yearly`` are
outputs of `monthly_returns` and `yearly_returns`. Returns are compared after rounding and reported unrounded.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from closebell.functions.dates import (
    month_label,
    month_number,
    month_start,
    year_label,
    year_of,
)
from closebell.functions.numbers import (
    round_for_comparison,
    factor_to_percent,
    finite_or_null,
    is_finite,
)
from closebell.market.registry import with_company_fields
from closebell.operators.joins import join_calendar, null_safe_join
from closebell.workspace import materialize


def monthly_returns(variations: DataFrame) -> DataFrame:
    """Compute ``n_returns`` and the compounded ``return_pct`` per ticker and ``month``, ignoring null variations."""
    return _with_return_pct(
        _compound_returns(variations, month_start(F.col("date")).alias("month"))
    )


def yearly_returns(variations: DataFrame) -> DataFrame:
    """Compute ``n_returns`` and the compounded ``return_pct`` per ticker and ``year``, ignoring null variations."""
    return _with_return_pct(
        _compound_returns(variations, year_of(F.col("date")).alias("year"))
    )


def period_returns(variations: DataFrame) -> DataFrame:
    """Compute monthly and yearly returns in one table. Years are compounded from months to scan the input only once."""
    month = F.col("month")
    monthly_growth = _compound_returns(
        variations, month_start(F.col("date")).alias("month")
    )
    exploded = monthly_growth.withColumn(
        "period", F.explode(F.array(month_label(month), year_label(month)))
    )
    by_period = exploded.groupBy("ticker", "period")
    return _with_return_pct(
        by_period.agg(
            F.sum("n_returns").alias("n_returns"), F.product("growth").alias("growth")
        )
    )


def return_matrix(variations: DataFrame) -> DataFrame:
    """Pivot returns to one row per ticker and year: ``m01`` to ``m12`` (null if no returns) and ``year_pct``."""
    monthly_growth = _compound_returns(
        variations, month_start(F.col("date")).alias("month")
    )
    month_cols = [
        factor_to_percent(
            F.max(F.when(F.month("month") == month, F.col("growth")))
        ).alias(f"m{month:02d}")
        for month in range(1, 13)
    ]
    by_year = monthly_growth.groupBy("ticker", year_of(F.col("month")).alias("year"))
    return by_year.agg(
        *month_cols, factor_to_percent(F.product("growth")).alias("year_pct")
    )


def best_and_worst_performers(returns: DataFrame) -> DataFrame:
    """Return the assets with the highest and lowest finite return, including ties. Expects a single period."""
    finite_returns = returns.filter(is_finite(F.col("return_pct")))
    rounded = materialize(
        finite_returns.withColumn("level", round_for_comparison(F.col("return_pct")))
    )
    extremes = rounded.agg(F.max("level").alias("best"), F.min("level").alias("worst"))
    unpivoted_extremes = extremes.unpivot([], ["best", "worst"], "kind", "level")
    return rounded.join(F.broadcast(unpivoted_extremes), "level").select(
        "kind", "ticker", "return_pct"
    )


def compare_to_benchmark(
    assets: DataFrame, benchmark: DataFrame, period_col: str
) -> DataFrame:
    """Add the full-period ``benchmark_pct`` and ``beats_benchmark``, which is null if either return is missing.

    An infinite asset return, caused by a zero close, is treated as missing.
    """
    benchmark_returns = benchmark.select(
        period_col, F.col("return_pct").alias("benchmark_pct")
    )
    asset_returns = assets.withColumn("return_pct", finite_or_null(F.col("return_pct")))
    return join_calendar(
        asset_returns, benchmark_returns, period_col, "left"
    ).withColumn("beats_benchmark", _beats_benchmark())


def comparable_months(monthly: DataFrame, benchmark_monthly: DataFrame) -> DataFrame:
    """Apply `compare_to_benchmark` and keep the months where both the asset and benchmark returns are finite."""
    compared = compare_to_benchmark(monthly, benchmark_monthly, "month")
    return compared.filter(
        F.col("return_pct").isNotNull() & is_finite(F.col("benchmark_pct"))
    )


def count_outperformers(
    yearly: DataFrame, benchmark_yearly: DataFrame, year: int
) -> DataFrame:
    """Count the assets with a finite return in ``year`` and those that beat the benchmark. Always returns one row."""
    in_year = F.col("year") == year
    benchmark_pct = benchmark_yearly.filter(in_year).select("return_pct").scalar()
    assets = yearly.filter(in_year & is_finite(F.col("return_pct"))).withColumn(
        "benchmark_pct", benchmark_pct
    )
    counts = assets.agg(
        F.count("*").alias("n_assets"),
        F.count_if(_beats_benchmark()).alias("n_beating"),
    )
    return counts.select(
        F.lit(year).cast("long").alias("year"),
        "n_assets",
        F.when(benchmark_pct.isNotNull(), F.col("n_beating")).alias("n_beating"),
        benchmark_pct.alias("benchmark_pct"),
    )


def rank_sectors(
    compared: DataFrame, registry: DataFrame, by: str = "mean_return_pct"
) -> DataFrame:
    """Rank sectors by ``mean_return_pct``, ``n_assets`` or ``n_beating``.

    Expects a single period of `compare_to_benchmark` output. Assets without a sector form their own group, and
    ties share a rank. ``n_beating`` is null if the benchmark return is missing.
    """
    assets = with_company_fields(
        compared.filter(F.col("return_pct").isNotNull()), registry, "sector"
    )
    sectors = assets.groupBy("sector").agg(
        F.count("*").alias("n_assets"),
        F.avg("return_pct").alias("mean_return_pct"),
        F.sum(F.col("beats_benchmark").cast("long")).alias("n_beating"),
    )
    # An unpartitioned window is safe here because there is only one row per sector.
    rank_window = Window.orderBy(round_for_comparison(F.col(by).cast("double")).desc())
    return sectors.withColumn("sector_rank", F.rank().over(rank_window).cast("long"))


def sector_leaders(
    monthly: DataFrame, registry: DataFrame, top_n: int = 5
) -> DataFrame:
    """Return the ``top_n`` assets by finite return in each sector and month, breaking ties by ticker.

    Spark applies the top-N limit to each input partition before the shuffle, so a large sector is never
    sorted by a single task. To keep that optimisation, group sizes use a separate aggregate instead of the window.
    """
    assets = materialize(
        with_company_fields(
            monthly.filter(is_finite(F.col("return_pct"))), registry, "sector"
        )
    )
    group_cols = ["sector", "month"]
    rank_window = Window.partitionBy(*group_cols).orderBy(
        round_for_comparison(F.col("return_pct")).desc(), "ticker"
    )
    leaders = assets.withColumn("place", F.row_number().over(rank_window)).filter(
        F.col("place") <= top_n
    )
    group_sizes = assets.groupBy(*group_cols).agg(F.count("*").alias("n_assets"))
    return null_safe_join(leaders, group_sizes, group_cols).select(
        "sector",
        month_label(F.col("month")).alias("period"),
        F.col("place").cast("long"),
        "ticker",
        "return_pct",
        "n_assets",
    )


def winning_streaks(compared: DataFrame) -> DataFrame:
    """Count the months each asset beat the benchmark and find its longest streak, choosing the earliest on ties.

    Expects the output of `comparable_months`. A streak requires consecutive calendar months, so a missing month
    also ends it.
    """
    is_win = F.col("beats_benchmark")
    cumulative_wins = F.count_if(is_win).over(
        Window.partitionBy("ticker").orderBy("month")
    )
    # Gaps and islands: the month number minus the cumulative win count is constant within a streak.
    labelled = compared.withColumn(
        "streak", F.when(is_win, month_number(F.col("month")) - cumulative_wins)
    )
    streaks = labelled.groupBy("ticker", "streak").agg(
        F.count("*").alias("n_months"),
        F.count_if(is_win).alias("length"),
        F.min(F.when(is_win, F.col("month"))).alias("start"),
    )
    return streaks.groupBy("ticker").agg(
        F.sum("n_months").alias("n_months"),
        F.sum("length").alias("n_wins"),
        F.max("length").alias("longest_streak"),
        month_label(F.min_by("start", F.struct(-F.col("length"), "start"))).alias(
            "streak_start"
        ),
    )


def ytd_returns_vs_benchmark(
    asset_prices: DataFrame, benchmark_prices: DataFrame
) -> DataFrame:
    """Compare each asset's daily year-to-date return with the benchmark's latest value in the same year.

    The benchmark is first forward-filled to every calendar day, which turns the as-of join into an equi-join.
    """
    benchmark_ytd = benchmark_prices.select(
        "date", "year", F.col("year_accumulated_variation").alias("benchmark_pct")
    ).dropna()
    next_date = F.lead("date").over(Window.partitionBy("year").orderBy("date"))
    year_end = F.make_date("year", F.lit(12), F.lit(31))
    date_ranges = benchmark_ytd.withColumn(
        "until", F.coalesce(F.date_sub(next_date, 1), year_end)
    )
    daily_benchmark = date_ranges.select(
        F.explode(F.sequence("date", "until")).alias("date"), "benchmark_pct"
    )

    assets = asset_prices.withColumn(
        "asset_pct", finite_or_null(F.col("year_accumulated_variation"))
    )
    asset_pct = F.col("asset_pct")
    benchmark_pct = F.col("benchmark_pct")
    return join_calendar(assets, daily_benchmark, "date", "left").select(
        "ticker",
        "date",
        asset_pct,
        benchmark_pct,
        (asset_pct - benchmark_pct).alias("excess_points"),
        F.try_divide(100 * asset_pct, benchmark_pct).alias("pct_of_benchmark"),
    )


def _compound_returns(variations: DataFrame, period: Column) -> DataFrame:
    variation = F.col("daily_variation")
    by_period = variations.groupBy("ticker", period)
    return by_period.agg(
        F.count(variation).alias("n_returns"), F.product(1 + variation).alias("growth")
    )


def _with_return_pct(compounded: DataFrame) -> DataFrame:
    return compounded.withColumn("return_pct", factor_to_percent(F.col("growth"))).drop(
        "growth"
    )


def _beats_benchmark() -> Column:
    return round_for_comparison(F.col("return_pct")) > round_for_comparison(
        F.col("benchmark_pct")
    )
