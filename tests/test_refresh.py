"""Test the outputs of a full refresh: staged files, reports, quarantined rows and catalog tables."""

import os
from datetime import date

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from closebell import Market, MarketSettings
from closebell.etl.load import load
from closebell.operators.validation import RejectedRowsError, SchemaMismatchError
from closebell.plans import quality, refresh
from closebell.plans.steps import storage
from closebell.schemas import MARKET_WIDE, PRICES, REGISTRY
from closebell.sources.warehouse import Warehouse
from tests.support import (
    assert_same_rows,
    make_quote_history,
    write_feeds,
    listed,
    rows_of,
    run_reference_sql,
)


@pytest.fixture
def clean_source(tmp_path):
    return write_feeds(
        tmp_path / "clean",
        listings_raw=listed("OLD"),
        quotes_raw=make_quote_history("OLD.SA", [1.0], date(2025, 1, 2)),
    )


@pytest.fixture
def flawed_source(tmp_path):
    # The truncated payload is synthetic test data.
    payloads = ['{"symbol": "A.SA", "sector": "Ports"}', '{"symbol": "A.S']
    return write_feeds(
        tmp_path / "flawed",
        listings_raw=listed("A", "A", None),
        quotes_raw=make_quote_history("A.SA", [1.0, 2.0, None])
        + make_quote_history("A.SA", [9.0]),
        rates_raw=[
            {"data": "3/1/2022", "valor": "1.0"},
            {"data": "31/2/2022", "valor": "1.0"},
        ],
        profiles_raw=[
            {"requested_ticker": "A.SA", "payload": payload} for payload in payloads
        ],
    )


def test_rerun_after_failure_overwrites_outputs_and_reports_all_quality_issues(
    spark, tmp_path, monkeypatch, clean_source, flawed_source
):
    output = str(tmp_path / "run")
    refresh.run_etl(spark, clean_source, output=output, database="restarted")
    with monkeypatch.context() as patch:
        patch.setattr("closebell.etl.load.write_report", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            refresh.run_etl(spark, flawed_source, output=output, database="restarted")
    summary = refresh.run_etl(spark, flawed_source, output=output, database="restarted")

    assert_same_rows(summary, run_reference_sql(flawed_source, "run_etl"))
    assert_same_rows(
        spark.table("restarted.prices").select(*PRICES.names),
        run_reference_sql(flawed_source, "load_tables"),
    )
    for folder, column, values in [
        ("quarantine/rates", "reason", ["unreadable_date"]),
        ("quarantine/registry", "reason", ["missing_ticker"]),
        ("quarantine/prices", "reason", ["missing_close"]),
        ("reports/failed_lookups", "src_seq", [2]),
        ("reports/duplicate_listings", "src_seq", [1, 2]),
        ("reports/duplicate_prices", "src_seq", [1, 4]),
    ]:
        assert rows_of(spark.read.parquet(f"{output}/{folder}"), column) == [
            (value,) for value in values
        ]
    for table, schema in (("registry", REGISTRY), ("prices", PRICES)):
        comments = {
            column.name: column.description
            for column in spark.catalog.listColumns(f"restarted.{table}")
        }
        assert comments == {
            column.name: column.metadata["comment"] for column in schema
        }


def test_etl_resumes_from_staged_files_without_source(spark, tmp_path, flawed_source):
    refresh.extract_stage(spark, flawed_source, output=str(tmp_path / "run"))
    summary = refresh.run_etl(
        spark, str(tmp_path / "gone"), output=str(tmp_path / "run"), keep_staged=True
    )
    assert_same_rows(summary, run_reference_sql(flawed_source, "run_etl"))


def test_strict_staging_fails_before_writing(spark, tmp_path, flawed_source):
    with pytest.raises(RejectedRowsError, match="1 rates"):
        refresh.extract_stage(
            spark, flawed_source, output=str(tmp_path / "run"), strict=True
        )
    assert not (tmp_path / "run").exists()


def test_rejected_load_leaves_both_tables_unchanged(
    spark, tmp_path, clean_source, flawed_source
):
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    output = str(tmp_path / "run")
    old_market = Market(spark, clean_source)
    new_market = Market(spark, flawed_source)
    load(
        warehouse,
        old_market.registry(),
        old_market.prices(),
        output,
        "CDI",
        strict=True,
    )

    registry = new_market.registry().dropna(subset="ticker")
    with pytest.raises(RejectedRowsError, match="0 registry rows and 1 price rows"):
        load(warehouse, registry, new_market.prices(), output, "CDI", strict=True)
    expected_error = (
        "close should be double but is string; day should be bigint but is missing"
    )
    with pytest.raises(SchemaMismatchError, match=expected_error):
        load(
            warehouse,
            registry,
            new_market.prices().drop("day").withColumn("close", F.lit("1")),
            output,
            "CDI",
        )
    for table, schema in (("registry", REGISTRY), ("prices", PRICES)):
        assert rows_of(warehouse.read(table, schema), "ticker") == [("OLD.SA",)]


def test_load_tables_supports_relative_output_path(spark, tmp_path, clean_source):
    prices = refresh.load_tables(
        spark, clean_source, output=os.path.relpath(tmp_path / "my run")
    )
    assert (
        prices.count() == 1
        and (tmp_path / "my run" / "warehouse" / "prices" / "year=2025").is_dir()
    )


def test_etl_supports_custom_market_settings(spark, tmp_path):
    source = write_feeds(
        tmp_path,
        listings_raw=[{"country": "mexico", "symbol": "M"}, *listed("A")],
        quotes_raw=make_quote_history("M.MX", [1.0, 2.0, 3.0], date(2019, 5, 6))
        + make_quote_history("A.SA", [1.0]),
        rates_raw=[
            {"data": "31/12/2018", "valor": "1.0"},
            {"data": "2/1/2019", "valor": "1.0"},
        ],
    )
    settings = MarketSettings(
        country="mexico", suffix=".MX", benchmark="TIIE", start=date(2019, 5, 7)
    )
    refresh.run_etl(
        spark,
        source,
        settings,
        database="mexico",
        registry_table="issuers",
        prices_table="closes",
    )
    assert rows_of(spark.table("mexico.issuers"), "ticker") == [("M.MX",)]
    expected = [("M.MX", "2019-05-07"), ("M.MX", "2019-05-08"), ("TIIE", "2019-01-02")]
    assert rows_of(spark.table("mexico.closes"), "ticker", "date") == expected


def test_documented_table_is_created_only_once(spark, tmp_path, flawed_source):
    data_dictionary = storage.create_documented_table(
        spark, flawed_source, output=str(tmp_path / "run")
    )
    wide = run_reference_sql(flawed_source, "market_wide_view")
    assert rows_of(data_dictionary) == sorted(
        (
            column.name,
            column.dataType.simpleString(),
            column.metadata["comment"],
            len(wide[column.name].drop_null()),
        )
        for column in MARKET_WIDE
    )
    with pytest.raises(AnalysisException, match="ALREADY_EXISTS"):
        storage.create_documented_table(
            spark, flawed_source, output=str(tmp_path / "run")
        )


def test_export_is_globally_sorted_in_filename_order(spread_out, tmp_path):
    quotes = [
        quote
        for ticker in ("b.SA", "A.SA", "C.SA")
        for quote in make_quote_history(ticker, [1.0] * 50)
    ]
    source = write_feeds(
        tmp_path / "source", listings_raw=listed("b", "A", "C"), quotes_raw=quotes[::-1]
    )
    refresh.export_sorted_prices(spread_out, source, output=str(tmp_path))
    files = [
        path.read_text().splitlines()
        for path in sorted((tmp_path / "export").glob("*.csv"))
    ]
    assert len(files) > 1
    assert {lines[0] for lines in files} == {"row_no,ticker,date,close,daily_variation"}
    assert [int(line.split(",")[0]) for lines in files for line in lines[1:]] == list(
        range(1, 151)
    )


def test_each_bar_is_written_to_exactly_one_status_partition(
    spark, tmp_path, messy_source
):
    violations = quality.validate_quote_bars(spark, messy_source, output=str(tmp_path))
    clean, quarantined = (
        spark.read.parquet(f"{tmp_path}/bars/status={name}")
        for name in ("clean", "quarantined")
    )
    assert rows_of(quarantined, "src_seq") == rows_of(
        violations.select("src_seq").distinct()
    )
    feed = Market(spark, messy_source).feed("quotes_raw")
    assert rows_of(clean.union(quarantined), "src_seq") == rows_of(feed, "src_seq")
