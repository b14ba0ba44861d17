"""Streaming jobs that process all available data and then stop. Rerunning with the same ``output`` resumes a job.

``landing`` is the landing directory for the streamed feed's files, if they don't arrive in ``source``.
"""

from pyspark.sql import DataFrame, SparkSession

from closebell.market.view import Market
from closebell.settings import BRAZIL, MarketSettings
from closebell.streaming.board import LatestQuotes
from closebell.streaming.ingest import FeedHealth, QuoteIngest
from closebell.streaming.returns import PriceAlerts, RunningReturns
from closebell.streaming.turnover import SectorTurnover
from closebell.workspace import resolve_output_dir


def stream_quote_ingest(
    spark: SparkSession,
    source: str,
    settings: MarketSettings = BRAZIL,
    output: str | None = None,
    n_batches: int = 3,
    landing: str | None = None,
) -> DataFrame:
    """Ingest quote files into a table as they arrive, deduplicating quotes regardless of lateness or redelivery."""
    return QuoteIngest(
        Market(spark, source, settings), resolve_output_dir(spark, output)
    ).catch_up(n_batches, landing)


def stream_running_returns(
    spark: SparkSession,
    source: str,
    settings: MarketSettings = BRAZIL,
    output: str | None = None,
    n_batches: int = 3,
    landing: str | None = None,
) -> DataFrame:
    """Update month-to-date and year-to-date returns incrementally, without recomputing the full history."""
    return RunningReturns(
        Market(spark, source, settings), resolve_output_dir(spark, output)
    ).catch_up(n_batches, landing)


def stream_price_alerts(
    spark: SparkSession,
    source: str,
    settings: MarketSettings = BRAZIL,
    output: str | None = None,
    n_batches: int = 3,
    landing: str | None = None,
) -> DataFrame:
    """Maintain alerts for price moves exceeding 10%, correcting them when an intervening quote arrives late."""
    return PriceAlerts(
        Market(spark, source, settings), resolve_output_dir(spark, output)
    ).catch_up(n_batches, landing)


def stream_latest_quotes(
    spark: SparkSession,
    source: str,
    settings: MarketSettings = BRAZIL,
    output: str | None = None,
    n_batches: int = 3,
    landing: str | None = None,
) -> DataFrame:
    """Maintain the latest non-deleted quote per ticker from the change feed."""
    return LatestQuotes(
        Market(spark, source, settings), resolve_output_dir(spark, output)
    ).catch_up(n_batches, landing)


def stream_sector_turnover(
    spark: SparkSession,
    source: str,
    settings: MarketSettings = BRAZIL,
    output: str | None = None,
    n_batches: int = 3,
    landing: str | None = None,
) -> DataFrame:
    """Maintain turnover per sector over four-week sliding windows starting each Monday."""
    return SectorTurnover(
        Market(spark, source, settings), resolve_output_dir(spark, output)
    ).catch_up(n_batches, landing)


def stream_feed_health(
    spark: SparkSession,
    source: str,
    settings: MarketSettings = BRAZIL,
    output: str | None = None,
    n_batches: int = 3,
    landing: str | None = None,
) -> DataFrame:
    """Maintain daily counts of received, late and incomplete quotes for feed monitoring."""
    return FeedHealth(
        Market(spark, source, settings), resolve_output_dir(spark, output)
    ).catch_up(n_batches, landing)
