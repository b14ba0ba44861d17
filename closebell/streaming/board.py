"""A quote board with the latest quote per ticker, maintained from the provider's revision feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebell.market.view import Market
from closebell.merges.quotes import (
    malformed_revision_reason,
    revised_quotes_table,
    filter_active,
    find_unapplied_revisions,
)
from closebell.sources.keyed_table import KeyedTable
from closebell.streaming.job import StreamingJob
from closebell.workspace import materialize_for_join

_QUOTE_COLUMNS = ("close", "volume", "revision_id")


class LatestQuotes(StreamingJob):
    """Maintains each ticker's latest active quote. If it is withdrawn, falls back to the previous one or deletes the row."""

    feed = "quote_revisions"
    columns = ("revision_id", "change_type", "date", "ticker", "close", "volume")

    def __init__(self, market: Market, folder: str):
        super().__init__(market, folder)
        self.quotes = revised_quotes_table(self.spark, f"{folder}/quotes")
        schema = "ticker string, date date, close double, volume long, revision_id long, n_live_days long"
        self.board = KeyedTable(self.spark, f"{folder}/board", schema, ["ticker"])

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        # Update the board first, because its delta is computed against the pre-batch state of the quotes table.
        changes = find_unapplied_revisions(
            self.quotes, batch_df.filter(malformed_revision_reason().isNull())
        )
        if self.board.version() != batch_id:
            existing_df = self.board.lookup(changes.select("ticker").distinct())
            self.board.restate(
                existing_df, self._updated(existing_df, changes), batch_id
            )
        self.quotes.upsert(changes, batch_id)

    def result(self) -> DataFrame:
        return self.board.read()

    def _updated(self, existing_df: DataFrame, changes: DataFrame) -> DataFrame:
        """Compute board rows for the changed tickers. History is read only for those whose latest quote was withdrawn."""
        live_days_delta = (~F.col("withdrawn")).cast("long") - F.col(
            "was_standing"
        ).cast("long")
        candidates = changes.withColumn("n_live_days", live_days_delta).unionByName(
            existing_df, allowMissingColumns=True
        )
        fallback_tickers = existing_df.join(
            changes.filter("withdrawn"), ["ticker", "date"], "left_semi"
        ).select("ticker")
        fallback_tickers, metrics = materialize_for_join(
            fallback_tickers, n_tickers=F.count("*")
        )
        if metrics["n_tickers"]:
            candidates = candidates.unionByName(
                filter_active(self.quotes.lookup(fallback_tickers)),
                allowMissingColumns=True,
            )

        n_live_days = F.sum("n_live_days").alias("n_live_days")
        revision_aggs = [
            F.max_by(name, "revision_id").alias(name)
            for name in (*_QUOTE_COLUMNS, "withdrawn")
        ]
        daily_quotes = (
            candidates.fillna({"withdrawn": False})
            .groupBy("ticker", "date")
            .agg(*revision_aggs, n_live_days)
        )
        latest_aggs = [
            F.max_by(name, F.when(~F.col("withdrawn"), F.col("date"))).alias(name)
            for name in ("date", *_QUOTE_COLUMNS)
        ]
        return (
            daily_quotes.groupBy("ticker")
            .agg(*latest_aggs, n_live_days)
            .filter(F.col("n_live_days") > 0)
        )
