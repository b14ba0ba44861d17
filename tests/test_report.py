"""Test the persisted answers report built from published tables."""

from datetime import date

import pyarrow.parquet as pq
import pytest

from closebell import MarketSettings
from closebell.cli import main
from closebell.plans import refresh
from tests.support import (
    make_feed_table,
    make_quote_history,
    write_feeds,
    listed,
    rows_of,
)

DIVIDENDS = [
    {"ticker": ticker, "date": date(2021, 12, 1), "amount": amount}
    for ticker, amount in (("A.SA", 2), ("IDLE.SA", 2), ("C.SA", 1), ("UNLISTED.SA", 9))
]


def test_report_matches_hand_calculation_and_is_rebuilt_from_published_tables(
    spark, tmp_path
):
    source = write_feeds(
        tmp_path / "source",
        listings_raw=listed("A", "B", "C", "IDLE"),
        profiles_raw=[
            {
                "requested_ticker": "A.SA",
                "payload": '{"symbol": "A.SA", "sector": "Ports"}',
            }
        ],
        quotes_raw=[
            *make_quote_history("A.SA", [1.0, 2.0]),
            *make_quote_history("B.SA", [2.0, 4.0]),
            *make_quote_history("C.SA", [2.0, 1.0]),
            *make_quote_history("C.SA", [3.0], date(2023, 1, 2)),
        ],
        rates_raw=[{"data": "2/1/2023", "valor": "1.0"}],
        dividends_raw=DIVIDENDS,
    )
    output = str(tmp_path / "run")
    top_payers = [
        ("top_dividend_payer", "A.SA", 2, 1),
        ("top_dividend_payer", "IDLE.SA", 2, 1),
    ]
    assert rows_of(
        refresh.answer_from_warehouse(spark, source, output=output, database="asked")
    ) == [
        ("beating_benchmark", "CDI", None, None),
        ("best_asset", "A.SA", 100, 1),
        ("best_asset", "B.SA", 100, 1),
        ("sector_by_assets", None, 2, 1),
        ("sector_by_assets", "Ports", 1, 2),
        ("sector_by_beating", None, None, None),
        ("sector_by_beating", "Ports", None, None),
        ("sector_by_return", None, 25, 2),
        ("sector_by_return", "Ports", 100, 1),
        *top_payers,
        ("worst_asset", "C.SA", -50, 1),
    ]

    pq.write_table(
        make_feed_table("dividends_raw", DIVIDENDS), tmp_path / "dividends_raw.parquet"
    )
    cli_args = [
        "answer_from_warehouse",
        "--source",
        str(tmp_path),
        "--output",
        output,
        "--database",
        "asked",
    ]
    cli_args += [
        "--published-registry",
        "asked.registry",
        "--published-prices",
        "asked.prices",
    ]
    main([*cli_args, "--year", "2023", "--sector-measures", "n_beating", "n_assets"])
    assert rows_of(spark.table("asked.answers")) == [
        ("beating_benchmark", "CDI", 1, 1),
        ("best_asset", "C.SA", 200, 1),
        ("sector_by_assets", None, 1, 1),
        ("sector_by_beating", None, 1, 1),
        *top_payers,
        ("worst_asset", "C.SA", 200, 1),
    ]


def test_rejects_single_published_table_or_unknown_measure(spark, empty_source):
    with pytest.raises(ValueError, match="both"):
        refresh.answer_from_warehouse(
            spark, empty_source, MarketSettings(published_prices="prices")
        )
    settings = MarketSettings(published_prices="prices", published_registry="registry")
    with pytest.raises(ValueError, match="n_beating"):
        refresh.answer_from_warehouse(
            spark, empty_source, settings, sector_measures=("size",)
        )
