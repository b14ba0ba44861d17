"""Tests that large feeds are partitioned by row count, minimize shuffling and produce the same results."""

import re

import pytest
from pyarrow import csv
from pyspark.sql import functions as F

from closebell import Market
from closebell.etl.transform import transform_prices
from closebell.market.quotes import deduplicate_hot_tickers
from closebell.operators import partitioning
from closebell.operators.joins import split_affected_rows
from closebell.plans import quality, refresh, risk, trends, upkeep
from closebell.schemas import STAGED_SCHEMAS
from closebell.sources.foreign_csv import ForeignFiles
from closebell.streaming.returns import PriceAlerts, RunningReturns
from tests.support import (
    assert_same_rows,
    write_feeds,
    listed,
    rows_of,
    run_reference_sql,
    weekdays,
)

ROWS_PER_TASK = 300
SYMBOLS = [f"S{i}" for i in range(80)]
DAYS = weekdays(480)[::12]


@pytest.fixture(scope="module")
def source(tmp_path_factory):
    """Write two years of data with stale prices, jumps, gaps, duplicates, an unlisted ticker and one hot ticker."""

    def make_quotes(ticker_id, days, price_offset=0):
        closes = [
            (
                10.0 + price_offset + (ticker_id + 3 * (i // 6)) % 7
                if (ticker_id + i) % 19
                else None
            )
            for i in range(40)
        ]
        quote = {"ticker": f"S{ticker_id}.SA", "volume": 9}
        return [
            {**quote, "date": day, "close": close} for day, close in zip(days, closes)
        ]

    quotes = [
        row
        for i in range(81)
        for row in make_quotes(i, DAYS[::9], 1) + make_quotes(i, DAYS)
    ]
    quotes += [
        row for price_offset in range(15) for row in make_quotes(0, DAYS, price_offset)
    ]
    quotes += [
        {"ticker": ticker, "date": DAYS[0], "close": 1.0} for ticker in (None, "CDI")
    ]
    revisions = [
        {
            "ticker": f"S{i}.SA",
            "date": day,
            "close": 8.0,
            "change_type": "upsert" if i % 3 else "delete",
        }
        for i in range(40)
        for day in (DAYS[i], weekdays(500)[-i - 1])
    ]
    return write_feeds(
        tmp_path_factory.mktemp("large"),
        listings_raw=listed(*SYMBOLS),
        quotes_raw=[
            {**row, "src_seq": i * 7919 % 10007} for i, row in enumerate(quotes)
        ],
        quote_revisions=revisions,
        rates_raw=[
            {"data": f"{day:%d/%m/%Y}", "valor": rate}
            for day in DAYS
            for rate in ("0.04", "0.05")
        ],
    )


@pytest.fixture
def session(spark, monkeypatch):
    """Return a new session, with partitioning thresholds lowered so the test feed counts as large."""
    monkeypatch.setattr(partitioning, "_ROWS_PER_TASK", ROWS_PER_TASK)
    monkeypatch.setattr(partitioning, "_FEW_BYTES", 0)
    return spark.newSession()


def max_partition_rows(df):
    return df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


def measure_shuffled_rows(session, action):
    """Run an action and return its result and the number of shuffle records its stages wrote."""
    context = session.sparkContext
    tracker = context.statusTracker()
    jvm_context = context._jsc.sc()
    jvm_context.listenerBus().waitUntilEmpty()
    prior_jobs = set(tracker.getJobIdsForGroup())
    result = action()
    jvm_context.listenerBus().waitUntilEmpty()
    stages = {
        stage
        for job in set(tracker.getJobIdsForGroup()) - prior_jobs
        for stage in tracker.getJobInfo(job).stageIds
    }
    tracked_stages = [stage for stage in stages if tracker.getStageInfo(stage)]
    return result, sum(
        jvm_context.statusStore().lastStageAttempt(stage).shuffleWriteRecords()
        for stage in tracked_stages
    )


def assert_step_is_bounded(job, method_name, monkeypatch):
    """Apply the feed in two batches and check the partition sizes of the method's input in the second batch."""
    original = getattr(job, method_name)
    captured_dfs = []
    monkeypatch.setattr(
        job, method_name, lambda df: captured_dfs.append(df) or original(df)
    )
    for batch_id in range(2):
        job.apply(
            job.market.feed(job.feed).filter(F.col("src_seq") % 2 == batch_id), batch_id
        )
    assert max_partition_rows(captured_dfs[-1]) <= 2 * ROWS_PER_TASK


def test_alerts_summarize_months_in_bounded_partitions_with_broadcast_disabled(
    session, source, tmp_path, monkeypatch
):
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    job = PriceAlerts(Market(session, source), str(tmp_path))
    assert_step_is_bounded(job, "_summarize", monkeypatch)
    assert_same_rows(job.result(), run_reference_sql(source, "stream_price_alerts"))


def test_running_returns_compound_across_months_in_bounded_partitions(
    session, source, tmp_path, monkeypatch
):
    job = RunningReturns(Market(session, source), str(tmp_path))
    assert_step_is_bounded(job, "across_months", monkeypatch)
    assert_same_rows(job.result(), run_reference_sql(source, "stream_running_returns"))


@pytest.mark.parametrize(
    "job",
    [
        quality.stale_price_runs,
        risk.ewma_volatility,
        risk.max_drawdown,
        trends.market_breadth,
    ],
)
def test_windows_share_one_shuffle_sized_by_row_count(session, source, job):
    result = job(session, source)
    plan = result._jdf.queryExecution().executedPlan().toString()
    (n_partitions,) = re.findall(
        r"Exchange hashpartitioning\(ticker#\d+, (\d+)\), REPARTITION_BY_NUM", plan
    )
    assert int(n_partitions) * ROWS_PER_TASK >= len(SYMBOLS) * len(DAYS)
    assert (
        plan.split("REPARTITION_BY_NUM")[0].count("Exchange hashpartitioning(ticker")
        == 1
    )
    assert_same_rows(result, run_reference_sql(source, job.__name__))


def find_buffering_operators(session, source, job):
    """Return the operators that buffer rows after listed quotes are partitioned, with and without broadcast joins."""
    operators = set()
    for broadcast_threshold in ("10m", "-1"):
        session.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast_threshold)
        result = job(session, source)
        plan = result._jdf.queryExecution().executedPlan().toString()
        downstream_plan = re.split("Exchange|ShuffledHashJoin", plan)[0]
        operators.add(
            tuple(
                re.findall(r"HashAggregate|SortMergeJoin|Sort(?= \[)", downstream_plan)
            )
        )
        assert_same_rows(result, run_reference_sql(source, job.__name__))
    return operators


def test_ewma_volatility_adds_one_sort_after_deduplication(session, source):
    assert find_buffering_operators(session, source, risk.ewma_volatility) == {
        ("Sort", "Sort")
    }


def test_stale_runs_reuse_deduplication_sort(session, source):
    assert find_buffering_operators(session, source, quality.stale_price_runs) == {
        ("Sort",)
    }


def test_stale_runs_handle_single_row_runs_and_cumulative_volume_overflow(
    spark, tmp_path
):
    days, large_volume = weekdays(6), 2**62
    bars = zip(
        days,
        [1.0, 1.0, 2.0, None, 2.0, 2.0],
        [large_volume, -5, large_volume, 7, None, large_volume],
    )
    quotes = [
        {"ticker": "A.SA", "date": day, "close": close, "volume": volume}
        for day, close, volume in bars
    ]
    runs_df = quality.stale_price_runs(
        spark,
        write_feeds(tmp_path, listings_raw=listed("A"), quotes_raw=quotes),
        min_rows=1,
    )
    expected = [
        (days[0], 2, large_volume),
        (days[2], 1, large_volume),
        (days[4], 2, large_volume),
    ]
    assert rows_of(runs_df, "run_start", "n_rows", "total_volume") == expected


def test_drawdowns_reuse_deduplication_sort(session, source):
    assert find_buffering_operators(session, source, risk.max_drawdown) == {("Sort",)}


def test_large_ticker_list_does_not_reshuffle_quotes(session, source):
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "40")
    quotes, n_shuffled = measure_shuffled_rows(
        session, lambda: Market(session, source).daily_quotes().toArrow()
    )
    assert len(quotes) == len(SYMBOLS) * len(DAYS)
    assert n_shuffled < 1.5 * len(quotes)
    assert (
        max_partition_rows(Market(session, source).daily_quotes()) <= 2 * ROWS_PER_TASK
    )


def test_hot_ticker_is_deduplicated_before_shuffle_by_ticker(session, source):
    deduplicated_df = deduplicate_hot_tickers(
        Market(session, source).quotes(), n_tasks=10
    )
    assert deduplicated_df.filter("ticker = 'S0.SA'").count() == len(DAYS)


def test_refresh_shuffles_full_history_only_for_initial_load(session, source, tmp_path):
    def run_refresh():
        return upkeep.refresh_prices(session, source, output=str(tmp_path)).toArrow()

    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "8k")
    expected = run_reference_sql(source, "refresh_prices")
    result, n_shuffled = measure_shuffled_rows(session, run_refresh)
    assert_same_rows(result, expected)
    assert len(expected) < n_shuffled < 3.5 * len(expected)
    assert_same_rows(run_refresh(), expected)


def test_affected_rows_cover_all_changed_keys_including_nulls(spark):
    keys = [(day, name) for day in (None, 1, 2, 3, 4) for name in (None, "a", "b")]
    changed_keys = [(None, "b"), (1, None), (2, "a"), (4, "a")]
    df, changes_df = (
        spark.createDataFrame(rows, "day int, name string")
        for rows in (keys, changed_keys)
    )
    affected, unaffected = map(
        rows_of, split_affected_rows(df, changes_df, ["day", "name"])
    )
    assert affected == [
        (None, None),
        (None, "a"),
        (None, "b"),
        (1, None),
        (2, "a"),
        (3, "a"),
        (4, "a"),
    ]
    assert unaffected == [key for key in keys if key not in affected]


def test_export_is_sorted_in_bounded_partitions(session, source, tmp_path):
    expected = run_reference_sql(source, "export_sorted_prices")
    assert_same_rows(
        refresh.export_sorted_prices(session, source, output=str(tmp_path)), expected
    )
    lines_by_file = [
        path.read_text().splitlines()[1:]
        for path in sorted(tmp_path.glob("export/*.csv"))
    ]
    assert max(map(len, lines_by_file)) <= 2 * ROWS_PER_TASK
    assert [
        int(line.split(",")[0]) for lines in lines_by_file for line in lines
    ] == list(range(1, len(expected) + 1))


def test_csv_duplicates_are_reported_without_extra_shuffle(session, source, tmp_path):
    for dataset in STAGED_SCHEMAS:
        table = (
            Market(session, source)
            .dataset(dataset)
            .toArrow()
            .sort_by("src_seq")
            .drop_columns("src_seq")
        )
        csv.write_csv(table, tmp_path / f"{dataset}.csv")
    files = ForeignFiles(
        session, {dataset: f"{tmp_path}/{dataset}.csv" for dataset in STAGED_SCHEMAS}
    )
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "1k")
    result, n_shuffled = measure_shuffled_rows(
        session, lambda: transform_prices(files, str(tmp_path), "CDI").toArrow()
    )
    assert_same_rows(result, run_reference_sql(source, "build_prices"))
    assert len(result) < n_shuffled < 3 * len(result)

    report_df = session.read.parquet(f"{tmp_path}/reports/duplicate_prices").drop(
        "src_seq"
    )
    assert rows_of(report_df) == rows_of(
        session.createDataFrame(run_reference_sql(source, "duplicate_prices")),
        *report_df.columns,
    )
