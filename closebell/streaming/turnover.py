"""Traded value per sector over sliding windows of whole weeks."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebell.market.quotes import deduplicate_quotes, select_quotes, traded
from closebell.market.registry import with_company_fields
from closebell.market.view import Market
from closebell.merges.quotes import first_quotes_table
from closebell.sources.keyed_table import KeyedTable
from closebell.streaming.job import StreamingJob
from closebell.workspace import materialize, materialize_for_join

_N_BUCKETS = 64
_TOTALS_SCHEMA = "n_quotes long, total_volume long, traded_value double"


class SectorTurnover(StreamingJob):
    """Maintains sector totals for sliding windows of ``n_weeks`` that start every Monday.

    A stored quote can be replaced by an earlier one that arrives late, and subtracting it would accumulate rounding
    errors. Instead, partial sums are stored per week and ticker hash bucket. Each batch recomputes the affected sums
    from the stored quotes and rolls them up into windows, so a late row only recomputes one bucket of one week.
    """

    def __init__(self, market: Market, folder: str, n_weeks: int = 4):
        super().__init__(market, folder)
        self.n_weeks = n_weeks
        self.sectors = materialize(market.registry().select("ticker", "sector"))
        self.quotes = first_quotes_table(
            self.spark, f"{folder}/quotes", filed_under="week date, bucket int"
        )
        schema = f"week date, bucket int, sector string, {_TOTALS_SCHEMA}"
        keys = ["week", "bucket", "sector"]
        self.weeks = KeyedTable(
            self.spark, f"{folder}/weeks", schema, keys, period=F.year("week")
        )
        schema = f"sector string, window_start date, {_TOTALS_SCHEMA}"
        self.totals = KeyedTable(
            self.spark, f"{folder}/totals", schema, ["window_start", "sector"]
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        incoming_df = deduplicate_quotes(
            select_quotes(batch_df, self.market.settings.start),
            self.sectors.select("ticker"),
        )
        bucket_cols = {
            "week": F.trunc("date", "week"),
            "bucket": F.pmod(F.hash("ticker"), F.lit(_N_BUCKETS)),
        }
        self.quotes.upsert(incoming_df.withColumns(bucket_cols), batch_id)

        batch_keys_df = (
            self.quotes.written_in(batch_id).select("week", "bucket").distinct()
        )
        changed_keys_df, metrics = materialize_for_join(
            batch_keys_df, weeks=F.collect_set("week")
        )
        quotes_df = self.quotes.lookup(
            changed_keys_df, self.quotes.periods(written_in=batch_id)
        )
        stale_df = self.weeks.lookup(
            changed_keys_df, {week.year for week in metrics["weeks"]}
        )
        self.weeks.restate(stale_df, self._weekly_sums(quotes_df), batch_id)

        offsets = [timedelta(weeks=offset) for offset in range(self.n_weeks)]
        window_starts = {
            week - offset for week in metrics["weeks"] for offset in offsets
        }
        required_weeks = {
            start + offset for start in window_starts for offset in offsets
        }
        weekly_df = self.weeks.read({week.year for week in required_weeks}).filter(
            F.col("week").isin(required_weeks)
        )
        is_affected = F.col("window_start").isin(window_starts)
        self.totals.restate(
            self.totals.read().filter(is_affected),
            self._windows(weekly_df).filter(is_affected),
            batch_id,
        )

    def result(self) -> DataFrame:
        return self.totals.read()

    def _weekly_sums(self, quotes_df: DataFrame) -> DataFrame:
        grouped = with_company_fields(
            traded(quotes_df), self.sectors, "sector"
        ).groupBy("week", "bucket", "sector")
        totals = {
            "n_quotes": F.count("*"),
            "total_volume": F.sum("volume"),
            "traded_value": F.sum("traded_value"),
        }
        return grouped.agg(*(total.alias(name) for name, total in totals.items()))

    def _windows(self, weekly_df: DataFrame) -> DataFrame:
        window_starts = F.array(
            *(F.date_sub("week", 7 * offset) for offset in range(self.n_weeks))
        )
        grouped = weekly_df.withColumn(
            "window_start", F.explode(window_starts)
        ).groupBy("sector", "window_start")
        return grouped.agg(
            *(
                F.sum(name).alias(name)
                for name in ("n_quotes", "total_volume", "traded_value")
            )
        )
