"""Build the warehouse's final report using only the published tables and dividend payments."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from closebell.analytics import income, performance
from closebell.functions.numbers import round_for_comparison
from closebell.schemas import ANSWERS
from closebell.sources.warehouse import Warehouse
from closebell.workspace import materialize_as_table

# Maps each supported sector ranking measure to its question label in the report.
SECTOR_QUESTIONS = {
    "mean_return_pct": "sector_by_return",
    "n_assets": "sector_by_assets",
    "n_beating": "sector_by_beating",
}


def publish_report(
    warehouse: Warehouse,
    registry_table: str,
    prices_table: str,
    payments: DataFrame,
    year: int,
    benchmark: str,
    sector_measures: Sequence[str] = tuple(SECTOR_QUESTIONS),
    report_table: str = "answers",
) -> DataFrame:
    """Overwrite ``report_table`` in the warehouse with one row per question and subject, and read it back.

    The report covers the year's best and worst assets, the number that beat the benchmark, sector rankings and the
    all-time top dividend payer. Ties are all listed and share a ``place``. Prices are scanned once, for that year only.

    Args:
        registry_table, prices_table: Catalog names of the published tables.
        sector_measures: Measures to rank sectors by. Each must be a key of `SECTOR_QUESTIONS`.
    """
    if unknown_measures := set(sector_measures) - SECTOR_QUESTIONS.keys():
        raise ValueError(
            f"Sectors can be ranked by {list(SECTOR_QUESTIONS)}, but not by {sorted(unknown_measures)}."
        )
    registry, prices = map(warehouse.spark.table, (registry_table, prices_table))
    daily_prices = prices.filter(F.col("year") == year).withColumn(
        "date", F.col("date").cast("date")
    )
    yearly_returns = materialize_as_table(performance.yearly_returns(daily_prices))
    asset_returns = yearly_returns.filter(F.col("ticker") != benchmark)
    benchmark_returns = yearly_returns.filter(F.col("ticker") == benchmark)

    top_payers = income.top_dividend_payers(payments, registry.select("ticker")).filter(
        F.col("period") == "all"
    )
    sectors = performance.rank_sectors(
        performance.compare_to_benchmark(asset_returns, benchmark_returns, "year"),
        registry,
    )
    outperformer_counts = performance.count_outperformers(
        asset_returns, benchmark_returns, year
    ).withColumn("ticker", F.lit(benchmark))
    sections = [
        _first_place_rows(
            performance.best_and_worst_performers(asset_returns),
            F.concat("kind", F.lit("_asset")),
            "return_pct",
        ),
        _first_place_rows(outperformer_counts, F.lit("beating_benchmark"), "n_beating"),
        _first_place_rows(top_payers, F.lit("top_dividend_payer"), "total_amount"),
        *(
            _sector_rank_rows(sectors, measure)
            for measure in dict.fromkeys(sector_measures)
        ),
    ]
    warehouse.replace(report_table, reduce(DataFrame.unionByName, sections), ANSWERS)
    return warehouse.read(report_table, ANSWERS)


def _first_place_rows(df: DataFrame, question: Column, value_col: str) -> DataFrame:
    """Build report rows for tickers tied for first place. The rank is constant, so no window is needed."""
    return _to_report_rows(df, question, "ticker", value_col, F.lit(1))


def _sector_rank_rows(sectors: DataFrame, measure: str) -> DataFrame:
    # An unpartitioned window is safe here because there is only one row per sector.
    rank = F.rank().over(
        Window.orderBy(round_for_comparison(F.col(measure).cast("double")).desc())
    )
    return _to_report_rows(
        sectors, F.lit(SECTOR_QUESTIONS[measure]), "sector", measure, rank
    )


def _to_report_rows(
    df: DataFrame, question: Column, subject_col: str, value_col: str, rank: Column
) -> DataFrame:
    rank = F.when(F.isnotnull(value_col), rank).cast("long")
    return df.select(question, subject_col, F.col(value_col).cast("double"), rank).toDF(
        *ANSWERS.names
    )
