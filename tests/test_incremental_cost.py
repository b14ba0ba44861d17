"""Tests that an incremental batch scans only the affected partitions of a multi-year history."""

import re
from collections import defaultdict
from datetime import date

import pytest
from pyspark.sql import functions as F

from closebell import Market
from closebell.merges.prices import refresh_prices, revised_prices_table
from closebell.plans import upkeep
from closebell.schemas import FEED_SCHEMAS
from closebell.sources.keyed_table import KeyedTable
from closebell.streaming.board import LatestQuotes
from closebell.streaming.returns import PriceAlerts, RunningReturns
from closebell.streaming.turnover import SectorTurnover
from tests.support import (
    assert_same_rows,
    make_feed_table,
    write_feeds,
    listed,
    rows_of,
    run_reference_sql,
    weekdays,
)

HISTORY = [
    {"ticker": ticker, "date": day, "close": 10.0 + i % 5, "volume": 100}
    for ticker in ("A.SA", "B.SA")
    for i, day in enumerate(weekdays(640)[::7])
]
NEW_DAY = [
    {"ticker": ticker, "date": date(2024, 6, 19), "close": 30.0, "volume": 5}
    for ticker in ("A.SA", "B.SA")
]
INCREMENTAL_BATCH = [
    *NEW_DAY,
    {"ticker": "A.SA", "date": date(2023, 3, 15), "close": 50.0, "volume": 7},
]
AFFECTED_MONTHS = {2023 * 12 + 3, 2024 * 12 + 6}


def as_revisions(rows):
    return [{**row, "change_type": "upsert"} for row in rows]


@pytest.fixture
def watch(monkeypatch):
    """Provide a function that runs an action and returns the periods in each partitioned table's scan inputs."""

    def track_scanned_partitions(action):
        scanned_partitions = defaultdict(set)
        original_scan = KeyedTable._scan

        def scan_spy(table, *args):
            df = original_scan(table, *args)
            for table_name, period in re.findall(
                r"(\w+)/v\d+-\d+/_period=(\d+)", " ".join(df.inputFiles())
            ):
                scanned_partitions[table_name].add(int(period))
            return df

        with monkeypatch.context() as patch:
            patch.setattr(KeyedTable, "_scan", scan_spy)
            action()
        return scanned_partitions

    return track_scanned_partitions


@pytest.mark.parametrize(
    ("job_type", "name", "by_year"),
    [
        (RunningReturns, "stream_running_returns", ["months", "returns"]),
        (PriceAlerts, "stream_price_alerts", ["months", "alerts"]),
        (SectorTurnover, "stream_sector_turnover", ["weeks"]),
        (LatestQuotes, "stream_latest_quotes", []),
    ],
)
def test_batch_with_late_row_scans_only_affected_partitions(
    spark, tmp_path, watch, job_type, name, by_year
):
    rows = as_revisions(HISTORY + INCREMENTAL_BATCH)
    source = write_feeds(
        tmp_path / "source", listings_raw=listed("A", "B"), **{job_type.feed: rows}
    )
    job = job_type(Market(spark, source), str(tmp_path / "output"))
    feed_df = job.market.feed(job.feed)
    seq_col = F.col(FEED_SCHEMAS[job.feed].names[0])
    job.apply(feed_df.filter(seq_col <= len(HISTORY)), 0)
    scanned_partitions = watch(
        lambda: job.apply(feed_df.filter(seq_col > len(HISTORY)), 1)
    )
    assert scanned_partitions == {
        "quotes": AFFECTED_MONTHS,
        **dict.fromkeys(by_year, {2023, 2024}),
    }
    assert_same_rows(job.result(), run_reference_sql(source, name))


def test_refresh_resumes_from_year_end_without_scanning_prior_year(
    spark, tmp_path, watch
):
    feeds = {"listings_raw": listed("A", "B"), "quotes_raw": HISTORY}
    revisions = as_revisions(
        [
            *NEW_DAY,
            {"ticker": "A.SA", "date": date(2024, 1, 1), "close": 3.0, "volume": 1},
        ]
    )
    output = str(tmp_path / "output")
    upkeep.refresh_prices(
        spark,
        write_feeds(tmp_path / "first", quote_revisions=revisions[:1], **feeds),
        output=output,
    )

    batch_df = spark.createDataFrame(make_feed_table("quote_revisions", revisions))
    table = revised_prices_table(spark, f"{output}/revised_prices")
    assert watch(lambda: refresh_prices(table, batch_df)) == {"revised_prices": {2024}}
    source = write_feeds(tmp_path / "all", quote_revisions=revisions, **feeds)
    assert_same_rows(
        upkeep.refresh_prices(spark, source, output=output),
        run_reference_sql(source, "refresh_prices"),
    )


def test_unchanged_partitions_are_not_shuffled_with_broadcast_disabled(
    spread_out, tmp_path
):
    table = KeyedTable(
        spread_out,
        str(tmp_path),
        "id long, value long",
        ["id"],
        period=(F.col("id") / 10).cast("int"),
    )
    table.upsert(spread_out.range(30).withColumn("value", F.col("id")))
    table.upsert(spread_out.range(25, 26).withColumn("value", -F.col("id")))
    current_df = table.read()
    assert rows_of(current_df, "value")[:2] == [(-25,), (0,)]

    above_shuffle, below_shuffle = (
        current_df._jdf.queryExecution().executedPlan().toString().split("Exchange")
    )
    assert re.findall(
        r"PartitionFilters: \[_period#\d+ (IN \([\d,]+\))", above_shuffle
    ) == ["IN (0,1)"]
    assert set(
        re.findall(r"PartitionFilters: .*?_period#\d+ = (\d+)", below_shuffle)
    ) == {"2"}
