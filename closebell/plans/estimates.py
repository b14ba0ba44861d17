"""Approximate aggregation jobs that use bounded-size sketches to reduce shuffle volume."""

from pyspark.sql import DataFrame, SparkSession

from closebell.analytics import sketches
from closebell.market.view import Market
from closebell.settings import BRAZIL, MarketSettings
from closebell.workspace import resolve_output_dir


def approx_return_quantiles(
    spark: SparkSession, source: str, settings: MarketSettings = BRAZIL
) -> DataFrame:
    """Estimate the median and tail quantiles of daily returns per sector and month."""
    market = Market(spark, source, settings)
    return sketches.return_quantiles(market.returns(), market.registry())


def approx_active_tickers(
    spark: SparkSession,
    source: str,
    settings: MarketSettings = BRAZIL,
    output: str | None = None,
) -> DataFrame:
    """Write daily sketches of traded tickers and merge them to estimate distinct counts over longer periods."""
    activity = sketches.daily_activity(
        Market(spark, source, settings).feed("quotes_raw")
    )
    activity_path = f"{resolve_output_dir(spark, output)}/daily_activity"
    activity.write.mode("overwrite").parquet(activity_path)
    return sketches.estimate_active_tickers(
        spark.read.schema(activity.schema).parquet(activity_path)
    )


def approx_heavy_tickers(
    spark: SparkSession,
    source: str,
    settings: MarketSettings = BRAZIL,
    share: float = 0.015,
) -> DataFrame:
    """Find heavy-hitter tickers, those with a disproportionate share of the feed, per ingestion month."""
    return sketches.heavy_hitter_tickers(
        Market(spark, source, settings).feed("quotes_raw"), share
    )
