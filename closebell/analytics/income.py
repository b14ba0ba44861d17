"""Total return and income analytics that account for dividends and splits.

``closes`` are daily quotes with a positive finite close. ``payments`` and ``splits`` are the cleaned events from
`closebell.market.corporate_actions`.
"""

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from closebell.functions.dates import month_start, year_label, year_of
from closebell.functions.numbers import round_for_comparison, factor_to_percent
from closebell.functions.reuse import let
from closebell.market.corporate_actions import aggregate_daily_payments
from closebell.market.quotes import (
    ticker_date_window,
    get_month_end_closes,
    filter_daily_to_listed,
)
from closebell.market.registry import with_company_fields
from closebell.operators.joins import asof_join, join_calendar

_MONEY_TYPE = "decimal(28,6)"
_DAYS_PER_YEAR = 365
_HOLDING_COLUMNS = ("bought", "sold", "cost", "n_days")
_NEWTON_STEPS = 30
_MAX_RESIDUAL = 1e-9


def top_dividend_payers(payments: DataFrame, listed: DataFrame) -> DataFrame:
    """Return the listed tickers with the highest dividends per share per year and overall (``all``), including ties."""
    by_period = payments.withColumn(
        "period", F.explode(F.array(year_label(F.col("date")), F.lit("all")))
    )
    totals = by_period.groupBy("period", "ticker").agg(
        F.sum("amount").cast(_MONEY_TYPE).alias("total_amount"),
        F.count("*").alias("n_payments"),
    )
    totals = filter_daily_to_listed(totals, listed)
    max_totals = totals.groupBy("period").agg(F.max("total_amount").alias("highest"))
    top_payers = join_calendar(totals, max_totals, "period").filter(
        F.col("total_amount") == F.col("highest")
    )
    return top_payers.select("period", "ticker", "total_amount", "n_payments")


def adjust_for_splits(quotes: DataFrame, splits: DataFrame) -> DataFrame:
    """Add ``split_factor`` (the product of all later split ratios) and the split-adjusted close and volume."""
    date_desc_window = Window.partitionBy("ticker").orderBy(F.desc("date"))
    split_factors = splits.withColumn(
        "split_factor", F.product("ratio").over(date_desc_window)
    ).select("ticker", F.date_sub("date", 1).alias("date"), "split_factor")
    factor = F.coalesce("split_factor", F.lit(1.0))
    return asof_join(quotes, split_factors, "ticker", "date", forward=True).withColumns(
        {
            "split_factor": factor,
            "adjusted_close": F.try_divide("close", factor),
            "adjusted_volume": F.col("volume") * factor,
        }
    )


def with_corporate_actions(
    closes: DataFrame, payments: DataFrame, splits: DataFrame
) -> DataFrame:
    """Add ``prev_date``, ``prev_close``, ``cash``, ``split_ratio`` and ``n_splits`` for each quote's interval.

    An interval runs from the previous quote (exclusive) to the current one (inclusive), so it captures events on
    days without a quote. Events after the last quote are dropped.
    """
    timeline = closes.unionByName(
        _daily_events(payments, splits), allowMissingColumns=True
    )
    totals = {
        "paid": F.sum("amount"),
        "log_shares": F.sum(F.log("ratio")),
        "splits_so_far": F.count("ratio"),
    }
    paid = F.zeroifnull("paid")
    log_shares = F.zeroifnull("log_shares")
    return (
        timeline.withColumns(
            {name: total.over(ticker_date_window()) for name, total in totals.items()}
        )
        .filter(F.col("close").isNotNull())
        .select(
            *closes.columns,
            F.lag("date").over(ticker_date_window()).alias("prev_date"),
            F.lag("close").over(ticker_date_window()).alias("prev_close"),
            (paid - F.lag(paid, 1, 0).over(ticker_date_window()))
            .cast("double")
            .alias("cash"),
            F.exp(
                log_shares - F.lag(log_shares, 1, 0).over(ticker_date_window())
            ).alias("split_ratio"),
            (
                F.col("splits_so_far")
                - F.lag("splits_so_far", 1, 0).over(ticker_date_window())
            ).alias("n_splits"),
        )
    )


def interval_growth_factor() -> Column:
    """Return a holding's growth factor over a `with_corporate_actions` interval, including dividends."""
    return F.col("split_ratio") * (F.col("close") + F.col("cash")) / F.col("prev_close")


def holding_intervals(
    closes: DataFrame, payments: DataFrame, splits: DataFrame
) -> DataFrame:
    """Return the `with_corporate_actions` intervals between consecutive quotes, each with its ``growth`` factor."""
    intervals = with_corporate_actions(
        closes.select("ticker", "date", "close"), payments, splits
    )
    return intervals.filter(F.isnotnull("prev_close")).withColumn(
        "growth", interval_growth_factor()
    )


def total_returns(
    closes: DataFrame, payments: DataFrame, splits: DataFrame
) -> DataFrame:
    """Compute yearly split-adjusted price returns and total returns (dividends reinvested)."""
    price_growth = F.col("split_ratio") * F.col("close") / F.col("prev_close")
    return _group_intervals_by_year(closes, payments, splits).agg(
        F.count("*").alias("n_steps"),
        factor_to_percent(F.product(price_growth)).alias("price_return_pct"),
        factor_to_percent(F.product("growth")).alias("total_return_pct"),
    )


def holding_vs_benchmark(
    closes: DataFrame, payments: DataFrame, splits: DataFrame, daily_rates: DataFrame
) -> DataFrame:
    """Compare each asset's yearly total return with the benchmark return over the same holding period.

    The holding period runs from ``held_from``, the close that starts the year's first interval, through ``held_to``,
    the year's last close. Using the full-year benchmark return would bias the comparison for assets listed or
    delisted mid-year. The comparison is null if the rates don't cover the whole holding period.
    """
    yearly = _group_intervals_by_year(closes, payments, splits).agg(
        F.min("prev_date").alias("held_from"),
        F.max("date").alias("held_to"),
        factor_to_percent(F.product("growth")).alias("total_return_pct"),
    )
    indexed = _with_benchmark_index(
        yearly, daily_rates, index_from="held_from", index_to="held_to"
    )
    compared = indexed.withColumn(
        "benchmark_pct", factor_to_percent(F.try_divide("index_to", "index_from"))
    )
    beats_benchmark = round_for_comparison(
        F.col("total_return_pct")
    ) > round_for_comparison(F.col("benchmark_pct"))
    return compared.withColumn("beats_benchmark", beats_benchmark).drop(
        "index_from", "index_to"
    )


def savings_plan(
    closes: DataFrame, payments: DataFrame, splits: DataFrame, daily_rates: DataFrame
) -> DataFrame:
    """Simulate dollar-cost averaging: invest 1 at each month's first close and reinvest dividends.

    The position is valued at the asset's last close. ``benchmark_value`` is the value on that date of the same
    deposits compounded at the benchmark rate, or null if the rates don't cover the whole period.
    """
    intervals = with_corporate_actions(
        closes.select("ticker", "date", "close"), payments, splits
    )
    indexed = intervals.withColumn(
        "asset_index",
        F.product(F.coalesce(interval_growth_factor(), F.lit(1.0))).over(
            ticker_date_window()
        ),
    )
    is_deposit = ~month_start(F.col("date")).eqNullSafe(month_start(F.col("prev_date")))

    def final_value(index_col: str) -> Column:
        units = F.sum(F.when(is_deposit, F.try_divide(F.lit(1), index_col)))
        return F.when(
            F.every(F.isnotnull(index_col)), units * F.max_by(index_col, "date")
        )

    return (
        _with_benchmark_index(indexed, daily_rates, benchmark_index="date")
        .groupBy("ticker")
        .agg(
            F.count_if(is_deposit).alias("n_deposits"),
            F.max("date").alias("valued_on"),
            final_value("asset_index").alias("asset_value"),
            final_value("benchmark_index").alias("benchmark_value"),
        )
    )


def sector_dividends(
    closes: DataFrame, payments: DataFrame, splits: DataFrame, registry: DataFrame
) -> DataFrame:
    """Compute the number of dividend payers and the mean and maximum yield per year and sector.

    An asset's yield is the sum of its payments, each divided by the close at which it could be reinvested. Unlike
    dividends per share, this is independent of price level and splits. Non-payers are included with a yield of 0.
    """
    by_year = _group_intervals_by_year(closes, payments, splits)
    asset_yields = by_year.agg(
        (100 * F.sum(F.col("cash") / F.col("close"))).alias("yield_pct")
    )
    return (
        with_company_fields(asset_yields, registry, "sector")
        .groupBy("year", "sector")
        .agg(
            F.count("*").alias("n_assets"),
            F.count_if(F.col("yield_pct") > 0).alias("n_payers"),
            F.avg("yield_pct").alias("mean_yield_pct"),
            F.max("yield_pct").alias("max_yield_pct"),
        )
    )


def trailing_yield(closes: DataFrame, payments: DataFrame) -> DataFrame:
    """Compute trailing 365-day dividends per share and dividend yield at each month's last quote."""
    timeline = get_month_end_closes(closes).unionByName(
        aggregate_daily_payments(payments), allowMissingColumns=True
    )
    trailing_window = (
        Window.partitionBy("ticker")
        .orderBy("day_number")
        .rangeBetween(1 - _DAYS_PER_YEAR, Window.currentRow)
    )
    trailing_totals = timeline.withColumn("day_number", F.unix_date("date")).select(
        "ticker",
        "date",
        "close",
        F.coalesce(F.sum("n_payments").over(trailing_window), F.lit(0)).alias(
            "n_payments"
        ),
        F.coalesce(F.sum("amount").over(trailing_window), F.lit(0))
        .cast(_MONEY_TYPE)
        .alias("trailing_amount"),
    )
    yield_pct = 100 * F.col("trailing_amount").cast("double") / F.col("close")
    return trailing_totals.filter(F.col("close").isNotNull()).withColumn(
        "yield_pct", yield_pct
    )


def holding_irr(
    closes: DataFrame, payments: DataFrame, splits: DataFrame, min_days: int = 90
) -> DataFrame:
    """Compute the annualised internal rate of return of buying one share at the first close and selling at the last.

    Splits multiply the shares held, and dividends are paid in cash after any same-day split. Each ticker's
    cash flows are collected into a single array, with one entry per payment date and one for the sale.
    """
    endpoints = closes.groupBy("ticker").agg(
        F.min("date").alias("bought"),
        F.max("date").alias("sold"),
        F.min_by("close", "date").alias("cost"),
        F.max_by("close", "date").alias("last_close"),
    )
    holdings = endpoints.withColumn(
        "n_days", F.datediff("sold", "bought").cast("long")
    ).filter(F.col("n_days") >= min_days)

    # Model the sale as an extra event. Only its row has the holding details, so propagate them across the ticker.
    sales = holdings.select(
        "ticker",
        F.col("sold").alias("date"),
        "last_close",
        F.struct(*_HOLDING_COLUMNS).alias("terms"),
    )
    events = sales.unionByName(
        _daily_events(payments, splits), allowMissingColumns=True
    )
    holding_details = F.first("terms", ignorenulls=True).over(
        Window.partitionBy("ticker")
    )
    holding_events = (
        events.withColumn("terms", holding_details)
        .select("*", "terms.*")
        .filter("date > bought AND date <= sold")
    )

    cash_per_share = F.coalesce("last_close", F.col("amount").cast("double"))
    log_shares = F.coalesce(
        F.sum(F.log("ratio")).over(ticker_date_window()), F.lit(0.0)
    )
    cash_flow = F.struct(
        (F.datediff("date", "bought") / _DAYS_PER_YEAR).alias("years"),
        (log_shares + F.log(cash_per_share) - F.log("cost")).alias("log_payback"),
    )
    inflows = holding_events.withColumn("flow", cash_flow).filter(
        cash_per_share.isNotNull()
    )
    cash_flows = inflows.groupBy("ticker", "n_days").agg(
        F.collect_list("flow").alias("flows")
    )
    return cash_flows.select(
        "ticker",
        "n_days",
        (100 * F.expm1(_solve_log_irr(F.col("flows")))).alias("irr_pct"),
    )


def _group_intervals_by_year(
    closes: DataFrame, payments: DataFrame, splits: DataFrame
) -> GroupedData:
    """Group the holding intervals by ticker and the year of their end date."""
    return holding_intervals(closes, payments, splits).groupBy(
        "ticker", year_of(F.col("date")).alias("year")
    )


def _with_benchmark_index(
    df: DataFrame, daily_rates: DataFrame, **date_cols: str
) -> DataFrame:
    """Add a benchmark index column for each ``output_col=date_col`` pair.

    The index is the value on that date of 1 invested before the first rate. It is defined from the day before the
    first rate through the day of the last, and is null outside that range.
    """
    rates = daily_rates.filter(F.isnotnull("daily_variation")).select(
        "ticker", "date", "daily_variation"
    )
    base_rows = rates.groupBy("ticker").agg(
        F.date_sub(F.min("date"), 1).alias("date"), F.lit(0.0).alias("daily_variation")
    )
    index_ranges = rates.unionByName(base_rows).select(
        "date",
        F.coalesce(
            F.date_sub(F.lead("date").over(ticker_date_window()), 1), "date"
        ).alias("until"),
        F.product(1 + F.col("daily_variation"))
        .over(ticker_date_window())
        .alias("index"),
    )
    daily_index = index_ranges.select(F.explode(F.sequence("date", "until")), "index")
    for output_col, date_col in date_cols.items():
        df = join_calendar(
            df, daily_index.toDF(date_col, output_col), date_col, "left"
        ).select(*df.columns, output_col)
    return df


def _daily_events(payments: DataFrame, splits: DataFrame) -> DataFrame:
    """Union payments and splits, with at most one ``amount`` row and one ``ratio`` row per ticker and date."""
    return (
        aggregate_daily_payments(payments)
        .drop("n_payments")
        .unionByName(splits, allowMissingColumns=True)
    )


def _solve_log_irr(cash_flows: Column) -> Column:
    """Solve for the continuously compounded rate at which the cost-normalised inflows have a present value of 1.

    The log present value is convex and decreasing in the rate. Newton's method starts at the rate where the most
    valuable inflow alone repays the cost, so it converges from below without overshooting and no exponent is
    ever positive. The query fails if the final residual exceeds ``_MAX_RESIDUAL``.
    """

    def present_value(rate: Column, time_weighted: bool = False) -> Column:
        def add_discounted_flow(acc: Column, flow: Column) -> Column:
            discounted = F.exp(flow["log_payback"] - rate * flow["years"])
            return acc + (flow["years"] * discounted if time_weighted else discounted)

        return F.aggregate(cash_flows, F.lit(0.0), add_discounted_flow)

    def newton_step(rate: Column, _: Column) -> Column:
        return let(
            present_value(rate),
            lambda pv: rate + F.log(pv) * pv / present_value(rate, time_weighted=True),
        )

    def check_convergence(rate: Column) -> Column:
        error = F.raise_error(
            F.format_string("The rate of return of %s did not converge.", "ticker")
        )
        return F.when(F.abs(present_value(rate) - 1) <= _MAX_RESIDUAL, rate).otherwise(
            error
        )

    lower_bound = F.array_max(
        F.transform(cash_flows, lambda flow: flow["log_payback"] / flow["years"])
    )
    return F.aggregate(
        F.sequence(F.lit(1), F.lit(_NEWTON_STEPS)),
        lower_bound,
        newton_step,
        check_convergence,
    )
