"""Extract raw feeds into staged CSV datasets."""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closebell.market.profiles import filter_successful_lookups, failed_lookups
from closebell.market.rates import find_undated_rates
from closebell.market.view import Market
from closebell.operators.validation import RejectedRowsError
from closebell.schemas import STAGED_SCHEMAS
from closebell.sources.files import write_report
from closebell.sources.staging import StagingArea
from closebell.workspace import materialize, run_concurrently


def get_staging_area(spark: SparkSession, folder: str) -> StagingArea:
    """Return the staging area for the run in ``folder``."""
    return StagingArea(spark, f"{folder}/staging")


def extract(
    market: Market,
    folder: str,
    datasets: Sequence[str] = tuple(STAGED_SCHEMAS),
    strict: bool = False,
) -> StagingArea:
    """Stage the given datasets, quarantine rates without a parseable date, and report failed lookups.

    Raises:
        RejectedRowsError: If ``strict`` is set and a rate has no parseable date. Raised before anything is written.
    """
    if (
        strict
        and "rates" in datasets
        and (n_undated := find_undated_rates(market.feed("rates_raw")).count())
    ):
        raise RejectedRowsError(f"{n_undated} rates have no readable date.")
    run_concurrently(
        market.spark,
        *(partial(_stage_dataset, market, folder, dataset) for dataset in datasets),
    )
    return get_staging_area(market.spark, folder)


def reconcile_row_counts(market: Market, staging: StagingArea) -> DataFrame:
    """Return one row per dataset comparing the raw feed's row count with the staged data."""
    summaries = [
        _reconcile_dataset(name, market.feed(f"{name}_raw"), staging.read(name))
        for name in STAGED_SCHEMAS
    ]
    return reduce(DataFrame.unionByName, summaries)


def _stage_dataset(market: Market, folder: str, dataset: str) -> None:
    if dataset == "profiles":
        lookups = materialize(market.lookups())
        write_report(failed_lookups(lookups), f"{folder}/reports/failed_lookups")
        df = filter_successful_lookups(lookups)
    else:
        df = market.dataset(dataset)
    if dataset == "rates":
        write_report(
            find_undated_rates(market.feed("rates_raw")), f"{folder}/quarantine/rates"
        )
    get_staging_area(market.spark, folder).write(dataset, df)


def _reconcile_dataset(
    dataset: str, raw_df: DataFrame, staged_df: DataFrame
) -> DataFrame:
    date_col = (
        F.col("date") if "date" in staged_df.columns else F.lit(None).cast("date")
    )
    ticker_stats = staged_df.groupBy("ticker").agg(
        F.count("*").alias("n"),
        F.min(date_col).alias("first"),
        F.max(date_col).alias("last"),
    )
    totals = ticker_stats.agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("n_staged"),
        F.count("ticker").alias("n_tickers"),
        F.coalesce(F.sum(F.when(F.col("ticker").isNull(), F.col("n"))), F.lit(0)).alias(
            "n_null_tickers"
        ),
        F.min("first").alias("first_date"),
        F.max("last").alias("last_date"),
    )
    return totals.select(
        F.lit(dataset).alias("dataset"),
        raw_df.agg(F.count("*")).scalar().alias("n_input"),
        "*",
    )
