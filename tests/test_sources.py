"""Test feed readers, CSV staging and keyed tables. The corrupted files are synthetic test data."""

import math
import sys
from datetime import date
from itertools import cycle, product
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from closebell.operators.duplicates import last_per_key
from closebell.schemas import FEED_SCHEMAS, STAGED_SCHEMAS
from closebell.sources.feeds import read_feed, read_rate_feed
from closebell.sources.history_files import parse_history_lines
from closebell.sources.keyed_table import KeyedTable
from closebell.sources.staging import read_csv, write_csv
from tests.support import make_feed_table, make_quote_history, rows_of

SPECIAL_CHARS = '"\\,\n\r\t\0 #a\N{ZERO WIDTH NO-BREAK SPACE}\N{LINE SEPARATOR}😀'


def test_csv_round_trip_preserves_values(spark, tmp_path):
    texts = [None, "x" * 100_000]
    texts += [
        "".join(chars)
        for length in range(1, 5)
        for chars in product(SPECIAL_CHARS, repeat=length)
    ]
    amounts = cycle(
        [None, math.inf, -math.inf, 5e-324, sys.float_info.max, 0.1 + 0.2, 2e23, -1e-7]
    )
    rows = [
        (number, amount, text, text)
        for number, (amount, text) in enumerate(zip(amounts, texts))
    ]
    df = spark.createDataFrame(
        rows, "number long, amount double, middle string, last string"
    )
    write_csv(df, str(tmp_path))
    assert rows_of(read_csv(spark, str(tmp_path), df.schema)) == rows


@pytest.mark.parametrize(
    "text",
    [
        "src_seq,date,ticker,volume,close\n1,2022-01-03,A,1,1\n",
        "src_seq,date,ticker,close,volume\n1,2022-01-03,A,cheap,1\n",
        "src_seq,date,ticker,close,volume\n1,2022-01-03,A\n",
    ],
)
def test_read_csv_rejects_mismatched_header_or_malformed_row(spark, tmp_path, text):
    (tmp_path / "quotes.csv").write_text(text)
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_csv(spark, str(tmp_path), STAGED_SCHEMAS["quotes"]).collect()


@pytest.mark.parametrize(
    ("name", "text"),
    [
        (
            "rates_raw.json",
            '[\n {"data": "03/01/2022", "valor": "0.5"},\n {"data": "4/1/2022", "valor": 0.25}\n]',
        ),
        (
            "rates_raw.jsonl",
            '{"src_seq":2,"data":"4/1/2022","valor":0.25}\n{"src_seq":1,"data":"03/01/2022","valor":"0.5"}',
        ),
    ],
)
def test_rates_load_from_json_with_quoted_or_unquoted_numbers(
    spark, tmp_path, name, text
):
    (tmp_path / name).write_text(text)
    assert rows_of(read_rate_feed(spark, str(tmp_path))) == [
        (1, "03/01/2022", "0.5"),
        (2, "4/1/2022", "0.25"),
    ]


def test_feed_column_names_are_case_insensitive(spark, tmp_path):
    quotes = make_feed_table("quotes_raw", make_quote_history("A.SA", [1.5]))
    capitalised = quotes.rename_columns([name.title() for name in quotes.column_names])
    pq.write_table(capitalised, tmp_path / "quotes_raw.parquet")
    feed = read_feed(spark, str(tmp_path), "quotes_raw")
    assert feed.columns == FEED_SCHEMAS["quotes_raw"].names
    assert rows_of(feed, "ticker", "close") == [("A.SA", 1.5)]


def test_history_parser_reports_rejection_reasons(spark):
    body = "Adj Close,CLOSE,Date\n\n1,2,2022-01-03\n1,2\n1,2,soon\n"
    files = [
        {"ticker": "A", "body": body},
        {"body": body},
        {"ticker": "A"},
        {"ticker": "A", "body": "Date,Open\n1,2"},
    ]
    lines = parse_history_lines(
        spark.createDataFrame(make_feed_table("history_files", files))
    )
    assert rows_of(lines, "file_id", "line_no", "reason", "rejected_text") == [
        (1, 3, None, None),
        (1, 4, "wrong_cell_count", "1,2"),
        (1, 5, "unreadable_date", "1,2,soon"),
        (2, 1, "missing_ticker", "Adj Close,CLOSE,Date"),
        (3, 1, "missing_body", None),
        (4, 1, "unknown_header", "Date,Open"),
    ]


KEY_VALUE_SCHEMA = "key string, value int"


@pytest.fixture(params=["spark", "spread_out"])
def session(request):
    return request.getfixturevalue(request.param)


def test_keyed_table_applies_upserts_and_restatements(session, tmp_path):
    table = KeyedTable(session, str(tmp_path), KEY_VALUE_SCHEMA, ["key"])
    assert (table.version(), rows_of(table.read())) == (None, [])

    table.upsert(
        session.createDataFrame(
            [(None, 0), ("a", 1), ("b", 2), ("c", 3)], KEY_VALUE_SCHEMA
        )
    )
    table.upsert(session.createDataFrame([(None, 9), ("a", None)], KEY_VALUE_SCHEMA))
    assert rows_of(table.read()) == [(None, 9), ("a", None), ("b", 2), ("c", 3)]

    stale = table.lookup(session.createDataFrame([("a",), ("b",)], "key string"))
    table.restate(
        stale, session.createDataFrame([("a", None), ("d", 4)], KEY_VALUE_SCHEMA)
    )
    assert rows_of(table.read()) == [(None, 9), ("a", None), ("c", 3), ("d", 4)]
    assert rows_of(table.written_in(2)) == [("b",), ("d",)]


def test_compaction_preserves_merged_rows_and_retains_superseded_files(
    session, tmp_path
):
    table = KeyedTable(
        session,
        str(tmp_path),
        KEY_VALUE_SCHEMA,
        ["key"],
        lambda df: last_per_key(df, ["key"], "value"),
        2,
    )
    for rows in (
        [("a", 5), ("b", 1)],
        [("a", 3)],
        [("b", 2), ("c", 0)],
        [("a", 4), ("c", 7)],
    ):
        table.upsert(session.createDataFrame(rows, KEY_VALUE_SCHEMA))
    assert rows_of(table.read()) == [("a", 5), ("b", 2), ("c", 7)]
    assert [Path(path).name for path in table.superseded()] == [
        f"v{version:08d}-{version:08d}" for version in range(3)
    ]
    assert rows_of(table.written_in(2)) == [("b",), ("c",)]


def test_small_deltas_are_compacted_without_rewriting_large_base(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"], compact_after=2)
    df = spark.range(20_000).selectExpr("string(id) AS key", "int(id) AS value")
    table.upsert(df)
    table.restate(df.filter("value = 1"), df.filter("false"))
    table.upsert(df.filter("value = 2").withColumn("value", F.lit(-2)))
    assert (tmp_path / "v00000001-00000002").exists() and not (
        tmp_path / "v00000000-00000002"
    ).exists()
    assert rows_of(table.read().filter("value < 3")) == [("0", 0), ("2", -2)]

    table.compact()
    assert all("v00000000-00000002" in path for path in table.read().inputFiles())
    assert rows_of(table.read().filter("value < 3")) == [("0", 0), ("2", -2)]


def test_failed_upsert_leaves_table_unchanged(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"])
    table.upsert(spark.createDataFrame([("a", 1)], KEY_VALUE_SCHEMA))
    update = spark.createDataFrame([("a", 2)], KEY_VALUE_SCHEMA)
    with pytest.raises(Exception, match="stopped"):
        table.upsert(update.withColumn("value", F.raise_error("stopped").cast("int")))
    assert (table.version(), rows_of(table.read())) == (0, [("a", 1)])
    table.upsert(update)
    assert (table.version(), rows_of(table.read())) == (1, [("a", 2)])


def test_upsert_skips_current_version_and_rejects_older_version(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"])
    for version, value in [(0, 1), (1, 2), (1, 3)]:
        table.upsert(spark.createDataFrame([("a", value)], KEY_VALUE_SCHEMA), version)
    assert rows_of(table.read()) == [("a", 2)]
    with pytest.raises(ValueError, match="too late"):
        table.upsert(table.read(), 0)
