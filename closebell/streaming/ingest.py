"""Streaming jobs that ingest quotes, deduplicated by ticker and date, and monitor feed health."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebell.functions.numbers import nan_to_null
from closebell.market.quotes import (
    QUOTE_KEY,
    has_null_key,
    filter_daily_to_listed,
    select_quotes,
)
from closebell.market.view import Market
from closebell.schemas import FEED_SCHEMAS
from closebell.sources.files import write_report
from closebell.sources.keyed_table import KeyedTable
from closebell.streaming.job import StreamingJob
from closebell.workspace import run_concurrently


class QuoteIngest(StreamingJob):
    """Keeps the first quote and an occurrence count per listed ticker and date. Rows with null keys are quarantined."""

    columns = tuple(FEED_SCHEMAS["quotes_raw"].names)

    def __init__(self, market: Market, folder: str):
        super().__init__(market, folder)
        schema = "ticker string, date date, src_seq long, close double, volume long, n_copies long"
        self.quotes = KeyedTable(
            self.spark,
            f"{folder}/quotes",
            schema,
            QUOTE_KEY,
            combine=_deduplicate_with_counts,
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        quotes = select_quotes(batch_df, self.market.settings.start).withColumn(
            "n_copies", F.lit(1)
        )
        reason = F.when(F.isnull("date"), "missing_date").otherwise("missing_ticker")
        null_key_df = batch_df.filter(has_null_key()).withColumn("reason", reason)
        run_concurrently(
            self.spark,
            lambda: self.quotes.upsert(
                filter_daily_to_listed(
                    _deduplicate_with_counts(quotes), self.market.listed()
                ),
                batch_id,
            ),
            lambda: write_report(
                null_key_df, f"{self.folder}/quarantine/batch_id={batch_id}"
            ),
        )

    def result(self) -> DataFrame:
        return self.quotes.read()


class FeedHealth(StreamingJob):
    """Tracks row count, lateness and completeness metrics per arrival date."""

    columns = ("date", "ticker", "close", "fetched_at")

    def __init__(self, market: Market, folder: str, very_late_days: int = 7):
        super().__init__(market, folder)
        self.very_late_days = very_late_days
        schema = (
            "arrival_date date, n_rows long, n_missing_key long, n_missing_close long, "
            "n_late long, n_very_late long, max_lag_days long, newest_date date"
        )
        self.health = KeyedTable(
            self.spark,
            f"{folder}/health",
            schema,
            ["arrival_date"],
            combine=_aggregate_daily_metrics,
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        arrival_date = F.col("fetched_at").cast("date")
        lag_days = F.datediff(arrival_date, "date").cast("long")
        daily_metrics = batch_df.groupBy(arrival_date.alias("arrival_date")).agg(
            F.count("*").alias("n_rows"),
            F.count_if(has_null_key()).alias("n_missing_key"),
            F.count_if(nan_to_null(F.col("close")).isNull()).alias("n_missing_close"),
            F.count_if(lag_days > 0).alias("n_late"),
            F.count_if(lag_days > self.very_late_days).alias("n_very_late"),
            F.max(lag_days).alias("max_lag_days"),
            F.max("date").alias("newest_date"),
        )
        self.health.upsert(daily_metrics, batch_id)

    def result(self) -> DataFrame:
        return self.health.read()


def _aggregate_daily_metrics(days: DataFrame) -> DataFrame:
    sum_aggs = [
        F.sum(name).alias(name) for name in days.columns if name.startswith("n_")
    ]
    max_aggs = [F.max(name).alias(name) for name in ("max_lag_days", "newest_date")]
    return days.groupBy("arrival_date").agg(*sum_aggs, *max_aggs)


def _deduplicate_with_counts(quotes: DataFrame) -> DataFrame:
    return quotes.groupBy(*QUOTE_KEY).agg(
        F.min("src_seq").alias("src_seq"),
        F.min_by("close", "src_seq").alias("close"),
        F.min_by("volume", "src_seq").alias("volume"),
        F.sum("n_copies").alias("n_copies"),
    )
