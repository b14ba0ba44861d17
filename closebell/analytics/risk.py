"""Per-asset volatility and risk metrics.

``returns`` has one row per ticker and date with a finite ``daily_return``. All metrics group by ticker
first, so they reuse the partitioning from the upstream returns calculation.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from closebell.functions.dates import year_of
from closebell.functions.numbers import annualise, factor_to_percent, finite_or_null
from closebell.market.quotes import ticker_date_window, filter_valid_closes
from closebell.operators.joins import join_calendar
from closebell.operators.rolling import with_rolling_moments

MIN_DAYS_PER_YEAR = 20

_VARIANCE_EPSILON = 1e-12
_RISK_EPSILON = 1e-9
_MAX_WEIGHT = 1e30


def rolling_volatility(
    returns: DataFrame, window_sizes: Sequence[int] = (21, 63)
) -> DataFrame:
    """Compute each asset's annualised rolling sample standard deviation of returns, null until the window is full."""
    volatilities = [
        annualise(F.sqrt(f"variance_{size}")).alias(f"volatility_{size}")
        for size in window_sizes
    ]
    moments = with_rolling_moments(
        returns, "daily_return", ticker_date_window(), window_sizes
    )
    return moments.select("ticker", "date", "daily_return", *volatilities)


def ewma_volatility(returns: DataFrame, decay: float = 0.94) -> DataFrame:
    """Compute exponentially weighted volatility and ``surprise``, the return divided by the prior standard deviation.

    The variance is seeded with the first squared return and then follows ``decay * v + (1 - decay) * r**2``.
    Dividing each term by the cumulative decay turns this recurrence into a running sum. To keep the weights from
    overflowing, the sum restarts in fixed-size blocks, and the few completed blocks are carried over exactly.
    """
    if not 0 < decay < 1:
        raise ValueError("decay must lie strictly between 0 and 1.")
    block_size = max(1, int(math.log(_MAX_WEIGHT) / -math.log(decay)))
    step = F.col("step")
    offset = F.col("offset")
    daily_return = F.col("daily_return")
    cumulative_frame = (Window.unboundedPreceding, Window.currentRow)
    block_window = (
        Window.partitionBy("ticker", "block")
        .orderBy("date")
        .rowsBetween(*cumulative_frame)
    )
    ticker_window = Window.partitionBy("ticker").orderBy("block", "date")

    shock = daily_return * daily_return * F.when(step == 0, 1.0).otherwise(1 - decay)
    block_total = F.when(offset == block_size - 1, F.col("from_block"))
    prior_block_totals = F.collect_list(block_total).over(
        ticker_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    carryover = F.aggregate(
        "finished",
        F.lit(0.0),
        lambda variance, total: variance * decay**block_size + total,
    )
    variances = (
        returns.withColumn("step", F.row_number().over(ticker_date_window()) - 1)
        .withColumns({"block": F.floor(step / block_size), "offset": step % block_size})
        .withColumn("decayed", F.pow(F.lit(decay), offset))
        .withColumn(
            "from_block",
            F.col("decayed") * F.sum(shock / F.col("decayed")).over(block_window),
        )
        .withColumn("finished", prior_block_totals)
        .withColumn(
            "variance", F.col("from_block") + decay * F.col("decayed") * carryover
        )
        .withColumn("before", F.lag("variance").over(ticker_window))
    )
    return variances.select(
        "ticker",
        "date",
        annualise(F.sqrt("variance")).alias("volatility"),
        F.when(
            F.col("before") >= _VARIANCE_EPSILON, daily_return / F.sqrt("before")
        ).alias("surprise"),
    )


def max_drawdown(closes: DataFrame) -> DataFrame:
    """Find each asset's maximum drawdown, choosing the earliest on ties. Assets with no drawdown get 0 and null dates.

    Each row tracks the deepest trough to date, so the recovery is the first close at the running high among the rows
    with the final trough. Everything is computed in date order, without an additional sort.
    """
    close, high = F.col("close"), F.col("high")
    cumulative_window = ticker_date_window().rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    drawdown = F.struct(
        F.round(close / high, 10).alias("level"),
        "date",
        (close / high).alias("ratio"),
        "peak_date",
    )
    max_drawdowns = (
        closes.withColumn("high", F.max(close).over(cumulative_window))
        .withColumn(
            "peak_date",
            F.max(F.when(close == high, F.col("date"))).over(cumulative_window),
        )
        .withColumn("trough", F.min(drawdown).over(cumulative_window))
        .groupBy("ticker")
        .agg(
            F.min(F.struct("trough", (close < high).alias("is_below"), "date")).alias(
                "worst"
            )
        )
    )
    has_drawdown = F.col("worst.trough.level") < 1
    return max_drawdowns.select(
        "ticker",
        factor_to_percent(F.col("worst.trough.ratio")).alias("drawdown_pct"),
        F.when(has_drawdown, F.col("worst.trough.peak_date")).alias("peak_date"),
        F.when(has_drawdown, F.col("worst.trough.date")).alias("trough_date"),
        F.when(has_drawdown & ~F.col("worst.is_below"), F.col("worst.date")).alias(
            "recovery_date"
        ),
    )


def risk_adjusted_returns(returns: DataFrame, daily_rates: DataFrame) -> DataFrame:
    """Compute each asset's yearly Sharpe and Sortino ratios from its daily excess returns over the benchmark rate."""
    rates = daily_rates.select("date", F.col("daily_variation").alias("rate")).dropna()
    excess = F.col("daily_return") - F.col("rate")
    shortfall = F.least(excess, F.lit(0.0))
    yearly_stats = _aggregate_by_year(
        join_calendar(returns, rates, "date"),
        mean_excess=F.avg(excess),
        deviation=F.stddev_samp(excess),
        downside=F.sqrt(F.avg(shortfall * shortfall)),
    )

    def risk_adjusted_ratio(risk_col: str) -> Column:
        return F.when(
            F.col(risk_col) >= _RISK_EPSILON,
            annualise(F.col("mean_excess") / F.col(risk_col)),
        )

    ratios = [
        risk_adjusted_ratio("deviation").alias("sharpe"),
        risk_adjusted_ratio("downside").alias("sortino"),
    ]
    return yearly_stats.select("ticker", "year", "n_days", "mean_excess", *ratios)


def market_beta(returns: DataFrame) -> DataFrame:
    """Fit a yearly least-squares regression of each asset's returns on the equal-weighted market return.

    If the market return is constant, ``beta``, ``alpha`` and ``r_squared`` are null. Otherwise, an asset with
    constant returns has a beta of 0 and a null ``r_squared``.
    """
    market_returns = returns.groupBy("date").agg(F.avg("daily_return").alias("market"))
    yearly_stats = _aggregate_by_year(
        join_calendar(returns, market_returns, "date"),
        asset_moves=F.min("daily_return") < F.max("daily_return"),
        market_moves=F.min("market") < F.max("market"),
        asset_mean=F.avg("daily_return"),
        market_mean=F.avg("market"),
        asset_variance=F.var_pop("daily_return"),
        market_variance=F.var_pop("market"),
        covariance=F.covar_pop("daily_return", "market"),
    )
    asset_varies = F.col("asset_moves")
    market_varies = F.col("market_moves")
    slope = F.try_divide("covariance", "market_variance")
    beta = F.when(market_varies, F.when(asset_varies, slope).otherwise(0.0))
    return yearly_stats.select(
        "ticker",
        "year",
        "n_days",
        beta.alias("beta"),
        (F.col("asset_mean") - beta * F.col("market_mean")).alias("alpha"),
        F.when(
            market_varies & asset_varies,
            slope * F.try_divide("covariance", "asset_variance"),
        ).alias("r_squared"),
    )


def value_at_risk(returns: DataFrame, days_per_exceedance: int = 20) -> DataFrame:
    """Compute historical one-day value at risk (VaR) and expected shortfall per ticker and year.

    The tail probability is ``1 / days_per_exceedance``, so the default gives 95% VaR.
    """
    rank_window = Window.partitionBy("ticker", "year").orderBy("daily_return", "date")
    year_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked = returns.withColumn("year", year_of(F.col("date"))).withColumns(
        {
            "place": F.row_number().over(rank_window),
            "n_days": F.count("*").over(year_window),
        }
    )
    n_days = F.col("n_days")
    tail = ranked.filter(
        (n_days >= MIN_DAYS_PER_YEAR)
        & (F.col("place") <= F.ceil(n_days / days_per_exceedance))
    )
    threshold = F.max("daily_return")
    return tail.groupBy("ticker", "year", "n_days").agg(
        (-100 * threshold).alias("var_pct"),
        # Floating-point error can push the mean of identical returns slightly above the threshold.
        (-100 * F.least(F.avg("daily_return"), threshold)).alias("shortfall_pct"),
        F.min_by("date", "place").alias("worst_date"),
    )


def liquidity(quotes: DataFrame, calendar: DataFrame) -> DataFrame:
    """Compute liquidity metrics per asset and year from daily quotes and their `build_market_calendar` output.

    ``n_days`` counts the year's market days between the asset's first and last valid close, quoted or not.
    ``traded_share`` is the fraction of those days with a trade. The other two metrics use only days with a trade.
    ``price_impact`` is the mean absolute return per million traded (Amihud, 2002).
    """
    abs_return = finite_or_null(
        F.abs(F.try_divide("close", F.lag("close").over(ticker_date_window())) - 1)
    )
    valid_quotes = join_calendar(
        filter_valid_closes(quotes.withColumn("move", abs_return)), calendar, "date"
    )
    traded_value = F.when(
        F.col("is_open") & (F.col("volume") > 0), F.col("close") * F.col("volume")
    )
    trade_stats = F.struct(
        F.count(traded_value).alias("count"),
        F.median(traded_value).alias("median"),
        F.avg(F.col("move") / traded_value).alias("impact"),
    )
    yearly_stats = valid_quotes.groupBy(
        "ticker", year_of(F.col("date")).alias("year")
    ).agg(
        F.min("before").alias("before"),
        F.max("through").alias("through"),
        trade_stats.alias("trades"),
    )
    active_periods = yearly_stats.groupBy("ticker").agg(
        F.min("before").alias("life_before"),
        F.max("through").alias("life_through"),
        F.sequence(F.min("year"), F.max("year")).alias("years"),
        F.map_from_entries(F.collect_list(F.struct("year", "trades"))).alias("trades"),
    )
    calendar_years = calendar.groupBy(year_of(F.col("date")).alias("year")).agg(
        F.min("before").alias("before"), F.max("through").alias("through")
    )
    ticker_years = join_calendar(
        active_periods.withColumn("year", F.explode("years")), calendar_years, "year"
    )
    n_days = F.least("through", "life_through") - F.greatest("before", "life_before")
    year_trade_stats = F.try_element_at("trades", "year")
    return ticker_years.filter(n_days >= MIN_DAYS_PER_YEAR).select(
        "ticker",
        "year",
        n_days.alias("n_days"),
        (F.nvl(year_trade_stats["count"], F.lit(0)) / n_days).alias("traded_share"),
        year_trade_stats["median"].alias("median_traded_value"),
        (year_trade_stats["impact"] * 1e6).alias("price_impact"),
    )


def _aggregate_by_year(returns: DataFrame, **agg_exprs: Column) -> DataFrame:
    """Aggregate per ticker and year, dropping groups with fewer than ``MIN_DAYS_PER_YEAR`` observations."""
    by_year = returns.groupBy("ticker", year_of(F.col("date")).alias("year"))
    yearly_stats = by_year.agg(
        F.count("*").alias("n_days"),
        *(expr.alias(name) for name, expr in agg_exprs.items()),
    )
    return yearly_stats.filter(F.col("n_days") >= MIN_DAYS_PER_YEAR)
