"""Transform staged datasets into the registry and prices. Duplicates are reported and never fail the run."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebell.market.prices import (
    format_price_table,
    flag_duplicate_prices,
    find_duplicate_prices,
    stack,
    deduplicate_prices_with_counts,
    with_returns,
)
from closebell.market.registry import build_registry
from closebell.operators.duplicates import find_duplicate_rows
from closebell.operators.joins import is_hot_key
from closebell.operators.partitioning import spread, estimate_task_count
from closebell.sources.files import write_report
from closebell.sources.foreign_csv import ForeignFiles
from closebell.sources.staging import StagingArea
from closebell.workspace import materialize_as_table, run_concurrently


def transform(
    staging: StagingArea | ForeignFiles, folder: str, benchmark: str
) -> tuple[DataFrame, DataFrame]:
    """Build the registry and prices concurrently and return both."""
    registry, prices = run_concurrently(
        staging.spark,
        lambda: transform_registry(staging, folder),
        lambda: transform_prices(staging, folder, benchmark),
    )
    return registry, prices


def transform_registry(staging: StagingArea | ForeignFiles, folder: str) -> DataFrame:
    """Build the registry from staged listings and profiles, reporting all listings with a duplicate ticker."""
    listings = staging.read("listings")
    write_report(
        find_duplicate_rows(listings, ["ticker"]),
        f"{folder}/reports/duplicate_listings",
    )
    return build_registry(listings, staging.read("profiles"))


def transform_prices(
    staging: StagingArea | ForeignFiles, folder: str, benchmark: str
) -> DataFrame:
    """Build prices from staged quotes and rates, reporting all rows with a duplicate (date, ticker) key.

    The files are parsed once. The result reads from a materialized table of the first row per key, not from the files.
    Deduplicating by aggregation tolerates skew, but joining a large aggregate back reshuffles every row. For large
    inputs, only hot tickers are therefore aggregated, and duplicates in the rest are flagged in a single sort.
    """
    combined_df = stack(staging.read("quotes"), staging.read("rates")).persist()
    try:
        n_tasks = estimate_task_count(combined_df)
        should_aggregate = (
            is_hot_key(combined_df, "ticker", n_tasks) if n_tasks else F.lit(True)
        )
        deduplicated_df = materialize_as_table(
            deduplicate_prices_with_counts(combined_df.filter(should_aggregate))
        )
        duplicates = find_duplicate_prices(
            combined_df.filter(should_aggregate), deduplicated_df
        )
        if n_tasks:
            flagged_df = materialize_as_table(
                flag_duplicate_prices(
                    spread(combined_df.filter(~should_aggregate), ["ticker"], n_tasks)
                ),
                "zstd",
            )
            deduplicated_df = deduplicated_df.unionByName(
                flagged_df.filter("is_first"), allowMissingColumns=True
            )
            duplicates = duplicates.unionByName(
                flagged_df.filter("n_copies > 1").select(*duplicates.columns)
            )
        write_report(duplicates, f"{folder}/reports/duplicate_prices")
    finally:
        combined_df.unpersist()
    return format_price_table(
        with_returns(spread(deduplicated_df, ["ticker"], n_tasks), benchmark)
    )
