"""Streaming results are right after every run, also when one stops in the middle of a batch."""

from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from closebell import Market
from closebell.plans import streams
from closebell.schemas import FEED_SCHEMAS
from closebell.sources.keyed_table import KeyedTable
from closebell.streaming.board import LatestQuotes
from closebell.streaming.returns import PriceAlerts
from closebell.streaming.turnover import SectorTurnover
from tests.messy_market import generate_messy_feeds
from tests.support import (
    assert_same_rows,
    make_feed_table,
    listed,
    rows_of,
    run_reference_sql,
)


def append_feed_file(source, feed, rows):
    """Land one more file in a feed's folder."""
    folder = source / f"{feed}.parquet"
    folder.mkdir(parents=True, exist_ok=True)
    pq.write_table(rows, folder / f"{len(list(folder.iterdir()))}.parquet")


@pytest.mark.parametrize(
    ("job", "stop_after"),
    [
        (streams.stream_quote_ingest, "quotes"),
        (streams.stream_running_returns, "months"),
        (streams.stream_price_alerts, "alerts"),
        (streams.stream_sector_turnover, "weeks"),
        (streams.stream_latest_quotes, "board"),
        (streams.stream_latest_quotes, "quotes"),
        (streams.stream_feed_health, "health"),
    ],
)
def test_resuming_after_a_stop_between_commits(
    spark, tmp_path, monkeypatch, job, stop_after
):
    source = tmp_path / "source"
    output = str(tmp_path / "output")
    streamed = (
        "quote_revisions" if job is streams.stream_latest_quotes else "quotes_raw"
    )
    tables = {
        feed: make_feed_table(feed, rows)
        for feed, rows in generate_messy_feeds(seed=3).items()
    }
    third = len(tables[streamed]) // 3
    for feed, rows in tables.items():
        append_feed_file(source, feed, rows[2 * third :] if feed == streamed else rows)
    assert_same_rows(
        job(spark, str(source), output=output),
        run_reference_sql(str(source), job.__name__),
    )

    write = KeyedTable._write

    def write_then_stop(table, *arguments):
        write(table, *arguments)
        if table.folder.endswith(stop_after):
            raise InterruptedError("stopped on purpose")

    append_feed_file(source, streamed, tables[streamed][:third])
    with monkeypatch.context() as stopping:
        stopping.setattr(KeyedTable, "_write", write_then_stop)
        with pytest.raises(StreamingQueryException, match="stopped on purpose"):
            job(spark, str(source), output=output)

    append_feed_file(source, streamed, tables[streamed][third : 2 * third])
    assert_same_rows(
        job(spark, str(source), output=output),
        run_reference_sql(str(source), job.__name__),
    )


def test_files_are_not_counted_again_and_keyless_rows_are_kept_whole(
    spark, tmp_path, messy_source
):
    for _ in range(2):
        result = streams.stream_quote_ingest(spark, messy_source, output=str(tmp_path))
    assert_same_rows(result, run_reference_sql(messy_source, "stream_quote_ingest"))

    quarantined = spark.read.parquet(f"{tmp_path}/quarantine")
    keyless = (
        Market(spark, messy_source)
        .feed("quotes_raw")
        .filter("date IS NULL OR ticker IS NULL")
    )
    assert rows_of(quarantined, "src_seq") == rows_of(keyless, "src_seq")
    assert quarantined.columns == [*keyless.columns, "reason", "batch_id"]
    assert quarantined.select("batch_id").distinct().count() == 3


@pytest.fixture
def after_each(spark, tmp_path):
    """Feed deliveries to a job that keeps running, and give some columns of its result after each."""

    def run(job_type, deliveries, *columns):
        source = tmp_path / "source"
        for feed in FEED_SCHEMAS:
            append_feed_file(
                source,
                feed,
                make_feed_table(feed, listed("A") if feed == "listings_raw" else []),
            )
        job = job_type(Market(spark, str(source)), str(tmp_path / "output"))
        query = job.start(f"{source}/{job.feed}.parquet", interval="100 milliseconds")
        try:
            for number, rows in enumerate(deliveries):
                pq.write_table(
                    make_feed_table(
                        job.feed, [{"ticker": "A.SA", **row} for row in rows]
                    ),
                    tmp_path / "upload",
                )
                (tmp_path / "upload").rename(
                    source / f"{job.feed}.parquet" / f"late{number}.parquet"
                )
                query.processAllAvailable()
                yield rows_of(job.result(), *columns)
        finally:
            query.stop()

    return lambda *arguments: list(run(*arguments))


def test_a_late_quote_withdraws_an_alert_months_later(after_each):
    def quote(month, close):
        return {"date": date(2022, month, 10), "close": close}

    deliveries = [
        [quote(1, 100.0), quote(5, 120.0)],
        [quote(3, 110.0)],
        [quote(4, 140.0)],
    ]
    alerts = after_each(PriceAlerts, deliveries, "close", "direction")
    assert alerts == [[(120, "up")], [], [(120, "down"), (140, "up")]]


def test_the_board_falls_back_and_then_clears(after_each):
    def revision(number, change, day):
        return {
            "revision_id": number,
            "change_type": change,
            "date": date(2022, 1, day),
        }

    deliveries = [
        [revision(1, "upsert", 3), revision(2, "upsert", 4)],
        [revision(4, "delete", 4)],
        [revision(3, "upsert", 4), revision(5, "delete", 3)],
    ]
    assert after_each(LatestQuotes, deliveries, "revision_id", "n_live_days") == [
        [(2, 2)],
        [(1, 1)],
        [],
    ]


def test_windows_vanish_with_their_only_trade(after_each):
    trade = {"date": date(2022, 2, 6), "close": 2.0}
    deliveries = [
        [{**trade, "src_seq": 2, "volume": 5}],
        [{**trade, "src_seq": 1, "volume": 0}],
    ]
    windows = [(date(2022, 1, day), 10.0) for day in (10, 17, 24, 31)]
    assert after_each(SectorTurnover, deliveries, "window_start", "traded_value") == [
        windows,
        [],
    ]
