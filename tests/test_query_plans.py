"""Test the physical plan properties that let jobs scale to large, skewed feeds."""

import re

import pytest

from closebell import Market, MarketSettings
from closebell.plans import (
    companies,
    income,
    performance,
    quality,
    refresh,
    risk,
    trends,
)
from tests.support import assert_same_rows, get_data_dir, run_reference_sql


def get_final_plan(df):
    df.collect()
    return df._jdf.queryExecution().executedPlan().executedPlan().toString()


@pytest.fixture
def session(spread_out):
    spread_out.conf.set("spark.sql.maxMetadataStringLength", "1000")
    yield spread_out
    spread_out.conf.unset("spark.sql.maxMetadataStringLength")


def test_quotes_are_partially_aggregated_before_shuffle_and_windows_share_one_sort(
    spark,
):
    plan = get_final_plan(Market(spark, get_data_dir("sf0.001")).asset_prices())
    operators = re.findall(
        r"Sort \[|Exchange hashpartitioning\(\w+|partial_min_by\(close|FileScan", plan
    )
    assert operators[:5] == [
        "Sort [",
        "Exchange hashpartitioning(ticker",
        "Exchange hashpartitioning(date",
        "partial_min_by(close",
        "FileScan",
    ]


def test_bucketed_table_queries_match_reference_and_avoid_shuffle(spark, messy_source):
    refresh.store_daily_quotes(spark, messy_source, database="bucketed")
    settings = MarketSettings(daily_table="bucketed.daily_quotes")
    for job in (risk.value_at_risk, risk.rolling_volatility, trends.monthly_bars):
        result = job(spark, messy_source, settings)
        assert "Exchange" not in result._jdf.queryExecution().executedPlan().toString()
        assert_same_rows(result, run_reference_sql(messy_source, job.__name__))
    for job in (refresh.load_tables, income.total_returns):
        assert_same_rows(
            job(spark, messy_source, settings),
            run_reference_sql(messy_source, job.__name__),
        )


def test_published_table_queries_match_reference_and_prune_year_partitions(session):
    source = get_data_dir("sf0.001")
    refresh.run_etl(session, source, database="published", table_format="orc")
    settings = MarketSettings(
        published_prices="published.prices", published_registry="published.registry"
    )
    for job in (
        performance.best_worst_asset,
        performance.count_beating_benchmark,
        performance.sector_ranking,
    ):
        assert_same_rows(
            job(session, "no feeds here", settings),
            run_reference_sql(source, job.__name__),
        )
    plan = get_final_plan(
        performance.sector_ranking(session, "no feeds here", settings)
    )
    scans = re.findall(r"FileScan orc \S*published\.prices.*", plan)
    assert scans and all(
        re.search(r"PartitionFilters: [^]]*year#\d+L = 2022", scan) for scan in scans
    )


def test_scan_pushes_down_date_filters_and_prunes_columns(session):
    plan = get_final_plan(
        performance.count_beating_benchmark(session, get_data_dir("sf0.001"))
    )
    (scan,) = [line for line in plan.splitlines() if "quotes_raw" in line]
    assert (
        "GreaterThanOrEqual(date,2022-01-03)" in scan
        and "LessThanOrEqual(date,2022-12-31)" in scan
    )
    assert scan.endswith("struct<src_seq:bigint,date:date,ticker:string,close:double>")


@pytest.mark.parametrize(
    "job",
    [
        companies.sector_as_of_date,
        income.holding_irr,
        income.total_returns,
        performance.period_returns,
        quality.filled_price_calendar,
        quality.quote_gaps,
        risk.ewma_volatility,
        risk.market_beta,
        trends.market_breadth,
        trends.turnover_rollup,
    ],
)
def test_plan_scans_quotes_once_without_python_udfs_or_cross_joins(session, job):
    plan = get_final_plan(job(session, get_data_dir("sf0.001")))
    assert plan.count("quotes_raw.parquet") == 1
    assert not re.search("Python|Arrow|Pandas|CartesianProduct|NestedLoopJoin", plan)
