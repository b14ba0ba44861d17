"""Streaming jobs that depend on the previous close and stay correct when quotes arrive out of order.

A late quote affects subsequent results, possibly months later. However, one month depends on another only through
its last close. Quotes are therefore aggregated independently per ticker and month. Each batch recomputes only the
affected months, then rebuilds the results from the monthly summaries of the affected year onward.
"""

from abc import abstractmethod

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from closebell.functions.dates import month_label, month_start
from closebell.functions.numbers import (
    round_for_comparison,
    factor_to_percent,
    is_finite,
    price_ratio,
)
from closebell.market.quotes import deduplicate_quotes, select_quotes
from closebell.market.view import Market
from closebell.merges.quotes import first_quotes_table
from closebell.merges.year_ends import (
    get_prior_year_end_closes,
    year_ends,
    year_ends_table,
    find_affected_years,
)
from closebell.operators.partitioning import spread
from closebell.sources.keyed_table import KeyedTable
from closebell.streaming.job import StreamingJob
from closebell.workspace import materialize_for_join


class _MonthlyReturnsBase(StreamingJob):
    """Base job that keeps quotes, monthly summaries, year-end closes and the year-partitioned ``results`` in sync."""

    def __init__(self, market: Market, folder: str, results: KeyedTable):
        super().__init__(market, folder)
        self.results = results
        self.quotes = first_quotes_table(self.spark, f"{folder}/quotes")
        summary_schema = self._summarize(self.quotes.read(periods=[])).schema
        year = F.year("month")
        self.months = KeyedTable(
            self.spark,
            f"{folder}/months",
            summary_schema,
            ["ticker", "month"],
            period=year,
        )
        self.year_ends = year_ends_table(self.spark, f"{folder}/year_ends")

    @abstractmethod
    def within_month(self) -> list[Column]:
        """Return aggregate expressions over one month's quotes. ``prev_close`` is null for the first quote."""

    @abstractmethod
    def across_months(self, monthly_df: DataFrame) -> DataFrame:
        """Compute results from full years of monthly summaries. ``prev_close`` is the prior month's last close."""

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        incoming_df = deduplicate_quotes(
            select_quotes(batch_df, self.market.settings.start), self.market.listed()
        )
        self.quotes.upsert(
            incoming_df.withColumn("month", month_start(F.col("date"))), batch_id
        )

        changed_keys_df, _ = materialize_for_join(
            self.quotes.written_in(batch_id).select("ticker", "month").distinct()
        )
        quotes_df = self.quotes.lookup(
            changed_keys_df, self.quotes.periods(written_in=batch_id)
        )
        self.months.upsert(self._summarize(quotes_df), batch_id)

        affected_keys_df, years = find_affected_years(
            changed_keys_df, self.months.periods(), "month"
        )
        monthly_df = self.months.lookup(affected_keys_df, years)
        self.year_ends.upsert(year_ends(monthly_df, "month"), batch_id)

        anchors_df = get_prior_year_end_closes(
            self.year_ends, changed_keys_df, "month"
        ).withColumn("is_anchor", F.lit(True))
        prev_month_close = F.lag("close").over(
            Window.partitionBy("ticker").orderBy("month")
        )
        anchored_df = spread(
            monthly_df.unionByName(anchors_df, allowMissingColumns=True),
            ["ticker"],
            self.months.n_tasks(years),
        )
        lagged_df = anchored_df.withColumn("prev_close", prev_month_close)
        recomputed_df = self.across_months(lagged_df.filter(F.isnull("is_anchor")))
        self.results.restate(
            self.results.lookup(affected_keys_df, years), recomputed_df, batch_id
        )

    def result(self) -> DataFrame:
        return self.results.read()

    def _summarize(self, quotes_df: DataFrame) -> DataFrame:
        prev_close = F.lag("close").over(
            Window.partitionBy("ticker", "month").orderBy("date")
        )
        close_aggs = [
            F.min_by("close", "date").alias("first_close"),
            F.max_by("close", "date").alias("close"),
        ]
        return (
            quotes_df.withColumn("prev_close", prev_close)
            .groupBy("ticker", "month")
            .agg(*close_aggs, *self.within_month())
        )


class RunningReturns(_MonthlyReturnsBase):
    """Maintains each asset's month-to-date and year-to-date return as of its last quote in every month."""

    def __init__(self, market: Market, folder: str):
        schema = (
            "ticker string, period string, n_days long, last_date date, close double, "
            "month_accumulated_variation double, year_accumulated_variation double"
        )
        year = F.substring_index("period", "-", 1).cast("int")
        results = KeyedTable(
            market.spark, f"{folder}/returns", schema, ["ticker", "period"], period=year
        )
        super().__init__(market, folder, results)

    def within_month(self) -> list[Column]:
        daily_return = _return_from_prev_close(F.col("close"))
        return [
            F.count("*").alias("n_days"),
            F.max("date").alias("last_date"),
            F.product(1 + daily_return).alias("inner_growth"),
            F.max_by(daily_return, "date").alias("last_variation"),
        ]

    def across_months(self, monthly_df: DataFrame) -> DataFrame:
        first_return = _return_from_prev_close(F.col("first_close"))
        month_growth = F.coalesce(1 + first_return, F.lit(1.0)) * F.coalesce(
            "inner_growth", F.lit(1.0)
        )
        year_growth = F.product(month_growth).over(
            Window.partitionBy("ticker", F.year("month")).orderBy("month")
        )
        has_last_return = (
            F.when(F.col("n_days") == 1, first_return)
            .otherwise(F.col("last_variation"))
            .isNotNull()
        )
        return monthly_df.withColumns(
            {
                "period": month_label(F.col("month")),
                "month_accumulated_variation": F.when(
                    has_last_return, factor_to_percent(month_growth)
                ),
                "year_accumulated_variation": F.when(
                    has_last_return, factor_to_percent(year_growth)
                ),
            }
        )


class PriceAlerts(_MonthlyReturnsBase):
    """Maintains active alerts for price moves beyond ``threshold`` and retracts those invalidated by late quotes."""

    def __init__(self, market: Market, folder: str, threshold: float = 0.1):
        self.threshold = threshold
        schema = "ticker string, date date, prev_close double, close double, daily_return double, direction string"
        results = KeyedTable(
            market.spark,
            f"{folder}/alerts",
            schema,
            ["ticker", "date"],
            period=F.year("date"),
        )
        super().__init__(market, folder, results)

    def within_month(self) -> list[Column]:
        return [
            F.min("date").alias("first_date"),
            F.collect_list(self._alert("date", "close")).alias("alerts"),
        ]

    def across_months(self, monthly_df: DataFrame) -> DataFrame:
        alerts = F.array_compact(
            F.array_append("alerts", self._alert("first_date", "first_close"))
        )
        direction = F.when(F.col("daily_return") > 0, "up").otherwise("down")
        return monthly_df.select("ticker", F.inline(alerts)).withColumn(
            "direction", direction
        )

    def _alert(self, date_col: str, close_col: str) -> Column:
        daily_return = _return_from_prev_close(F.col(close_col))
        alert = F.struct(
            F.col(date_col).alias("date"),
            "prev_close",
            F.col(close_col).alias("close"),
            daily_return.alias("daily_return"),
        )
        abs_return = F.abs(daily_return)
        return F.when(
            is_finite(daily_return)
            & (abs_return > self.threshold)
            & (round_for_comparison(abs_return) > self.threshold),
            alert,
        )


def _return_from_prev_close(close: Column) -> Column:
    return price_ratio(close, F.col("prev_close")) - 1
