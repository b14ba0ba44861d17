"""Tests for reading and publishing CSV files extracted by an external tool."""

import csv
import math
from datetime import date
from itertools import product

import pytest

from closebell.operators.validation import SchemaMismatchError
from closebell.plans import refresh
from closebell.sources.foreign_csv import read_external_csv
from closebell.sources.staging import write_csv
from tests.support import rows_of

SPECIAL_CHARS = '"\\,\n\r\0 #\N{ZERO WIDTH NO-BREAK SPACE}\N{LINE SEPARATOR}😀'
NAME = ' First, "quoted"\\\r\nand ação '
FILES = {
    "rates": [("date", "ticker", "daily_variation"), ("2022-01-03", "CDI", 0.5)],
    "listings": [
        ("country", "name", "full_name", "isin", "currency", "ticker"),
        ("brazil", NAME, "null", "", "BRL", "A.SA"),
        ("brazil", "Second", "Fuller", "", "BRL", "A.SA"),
        ("brazil", "Nameless", "", "", "BRL", "NaN"),
    ],
    "profiles": [
        ("city", "state", "country", "industry", "sector", "ticker"),
        ("Porto", "NA", "Brazil", "Ships", "Ports", "A.SA"),
    ],
    "quotes": [
        ("date", "ticker", "close", "volume"),
        ("2022-01-03", "A.SA", 0.0, 1200.0),
        ("2022-01-04", "A.SA", 2.0, "N/A"),
        ("2022-01-04", "A.SA", 9.0, 5),
        ("2022-01-05", "A.SA", "NaN", 5),
    ],
}


def write(path, records, line_end="\r\n"):
    with path.open("w", newline="", encoding="utf-8") as file:
        csv.writer(
            file, lineterminator=line_end, quoting=csv.QUOTE_NONNUMERIC
        ).writerows(records)
    return str(path)


def collect_in_order(df):
    return [row[1:] for row in rows_of(df)]


def test_rows_are_ordered_by_file_and_line(spread_out, tmp_path):
    (tmp_path / "b.csv").write_bytes(
        b"\xef\xbb\xbfDate,Ticker,Close,Volume\r\n\r\n2022-01-03,C.SA,3.5,\r\n"
    )
    (tmp_path / "a.csv").write_bytes(
        b"date,ticker,close,volume\n2022-01-04,B.SA,NaN,1200.0\n2022-01-03,A.SA,1.5,N/A"
    )
    assert collect_in_order(read_external_csv(spread_out, str(tmp_path), "quotes")) == [
        (date(2022, 1, 4), "B.SA", None, 1200),
        (date(2022, 1, 3), "A.SA", 1.5, None),
        (date(2022, 1, 3), "C.SA", 3.5, None),
    ]


def make_edge_case_listings():
    texts = [
        "".join(chars)
        for length in range(1, 4)
        for chars in product(SPECIAL_CHARS, repeat=length)
    ]
    texts.insert(400, "longer than several splits\n" * 300)
    return [(text, "b", text, "d", "e", text) for text in texts]


def test_minimally_quoted_values_round_trip(spark, tmp_path):
    records = make_edge_case_listings()
    write_csv(spark.createDataFrame(records, list(FILES["listings"][0])), str(tmp_path))
    assert (
        collect_in_order(read_external_csv(spark, str(tmp_path), "listings")) == records
    )


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_reads_values_spanning_input_splits(spread_out, tmp_path, line_end):
    records = make_edge_case_listings()
    path = write(tmp_path / "listings.csv", [FILES["listings"][0], *records], line_end)
    session = spread_out.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "1999")
    assert session.read.text(path).rdd.getNumPartitions() > 20
    assert collect_in_order(read_external_csv(session, path, "listings")) == records


# The malformed records are synthetic test data.
@pytest.mark.parametrize(
    "record",
    ["2022-01-03,A.SA,1.5", "2022-01-03,A.SA,1.5,5,6", '2022-01-03,A.SA,1.5,"5\n\n'],
)
def test_rejects_malformed_record(spark, tmp_path, record):
    (tmp_path / "quotes.csv").write_text(f"date,ticker,close,volume\n{record}")
    with pytest.raises(Exception, match="MALFORMED|unclosed"):
        read_external_csv(spark, str(tmp_path), "quotes").select("ticker").collect()


def test_rejects_mismatched_header(spark, tmp_path):
    with pytest.raises(SchemaMismatchError, match="header"):
        read_external_csv(
            spark,
            write(tmp_path / "quotes.csv", [("date", "ticker", "volume", "close")]),
            "quotes",
        )


@pytest.mark.parametrize(
    ("table_format", "options", "ending"),
    [
        ("orc", {"compression": "zlib"}, "zlib.orc"),
        ("json", None, "json"),
        ("csv", {"sep": ";"}, "csv"),
    ],
)
def test_every_format_publishes_the_same_rows(
    spark, tmp_path, table_format, options, ending
):
    paths = {
        name: write(tmp_path / f"{name}.txt", records)
        for name, records in FILES.items()
    }
    table_config = {
        "prices_table": "closes",
        "table_format": table_format,
        "table_options": options,
    }
    assert rows_of(
        refresh.load_csv_files(
            spark, "unused", output=str(tmp_path), **paths, **table_config
        )
    ) == [
        ("2022-01-03", "A.SA", 0.0, 1200.0, None, None, None, NAME, None, "Ports"),
        ("2022-01-03", "CDI", None, None, 0.5, 1.5, 1.5, None, None, None),
        (
            "2022-01-04",
            "A.SA",
            2.0,
            None,
            math.inf,
            math.inf,
            math.inf,
            NAME,
            None,
            "Ports",
        ),
    ]
    assert list(tmp_path.glob(f"warehouse/closes/year=2022/*.{ending}"))
    audit_dirs = (
        "reports/duplicate_listings",
        "reports/duplicate_prices",
        "quarantine/registry",
        "quarantine/prices",
    )
    assert [
        spark.read.parquet(f"{tmp_path}/{subdir}").count() for subdir in audit_dirs
    ] == [2, 2, 1, 1]
