"""Test returns against hand-calculated values."""

import math
from datetime import date

import pytest

from closebell import Market, MarketSettings
from closebell.market.prices import build_prices
from closebell.plans import performance, quality
from closebell.plans.steps.prices import sorted_prices
from tests.support import make_quote_history, write_feeds, listed, rows_of, weekdays

INF = math.inf

# ticker, date, close, prev_close, daily_factor, daily_variation, month-to-date and year-to-date percent
WORKED_EXAMPLE = [
    ("A.SA", "2022-01-28", 100.0, None, 1, None, None, None),
    ("A.SA", "2022-01-31", 110.0, 100, 1.1, 0.1, 10, 10),
    ("A.SA", "2022-02-01", 121.0, 110, 1.1, 0.1, 10, 21),
    ("A.SA", "2022-02-02", None, 121, 1, None, None, None),
    ("A.SA", "2022-02-03", 200.0, None, 1, None, None, None),
    ("A.SA", "2022-02-04", 100.0, 200, 0.5, -0.5, -45, -39.5),
    ("A.SA", "2023-01-02", 125.0, 100, 1.25, 0.25, 25, 25),
    ("CDI", "2022-01-31", None, None, 1, 0.01, 1, 1),
    ("CDI", "2022-02-01", None, None, 1, 0.02, 2, 3.02),
    ("Z.SA", "2022-01-03", 10.0, None, 1, None, None, None),
    ("Z.SA", "2022-01-04", 0.0, 10, 0, -1, -100, -100),
    ("Z.SA", "2022-01-05", 0.0, 0, 1, None, None, None),
    ("Z.SA", "2022-01-06", 5.0, 0, INF, INF, None, None),
    ("Z.SA", "2022-02-01", 10.0, 5, 2, 1, 100, None),
]


def test_prices_match_worked_example(spark, tmp_path):
    quotes = [
        {"ticker": row[0], "date": date.fromisoformat(row[1]), "close": row[2]}
        for row in WORKED_EXAMPLE[::-1]
    ]
    quotes.append({"ticker": "A.SA", "date": date(2022, 1, 31), "close": 999.0})
    rates = [
        {"data": "31/01/2022", "valor": "1.0"},
        {"data": "1/2/2022", "valor": "2.0"},
    ]
    market = Market(
        spark,
        write_feeds(
            tmp_path, listings_raw=listed("A", "Z"), quotes_raw=quotes, rates_raw=rates
        ),
    )
    columns = [
        "ticker",
        "date",
        "close",
        "prev_close",
        "daily_factor",
        "daily_variation",
    ]
    for prices in (
        market.prices(),
        build_prices(market.quotes(), market.rates(), "CDI"),
    ):
        actual = rows_of(
            prices,
            *columns,
            "month_accumulated_variation",
            "year_accumulated_variation",
        )
        assert actual == [pytest.approx(row) for row in WORKED_EXAMPLE]


def test_2022_rates_compound_to_known_annual_return(spark, tmp_path):
    # Published daily rates for 2022 in percent, mapped to the number of business days each was in effect.
    days_by_rate = {
        "0.034749": 23,
        "0.040168": 28,
        "0.043739": 33,
        "0.047279": 30,
        "0.049037": 34,
        "0.050788": 103,
    }
    values = [value for value, n_days in days_by_rate.items() for _ in range(n_days)]
    rates = [
        {"data": f"{day:%d/%m/%Y}", "valor": value}
        for day, value in zip(weekdays(len(values)), values)
    ]
    annual_returns = performance.period_returns(
        spark, write_feeds(tmp_path, rates_raw=rates)
    ).filter("period = '2022'")
    assert rows_of(annual_returns) == [
        ("CDI", "2022", 251, pytest.approx(12.390989066, abs=1e-9))
    ]


def test_quote_with_benchmark_ticker_takes_precedence_over_rate(spark, tmp_path):
    rates = [{"data": "3/1/2022", "valor": "1.0"}, {"data": "4/1/2022", "valor": "2.0"}]
    source = write_feeds(
        tmp_path,
        listings_raw=listed("CDI"),
        quotes_raw=make_quote_history("CDI", [7.0]),
        rates_raw=rates,
    )
    settings = MarketSettings(suffix="")
    prices = rows_of(
        Market(spark, source, settings).prices(), "date", "close", "daily_variation"
    )
    assert prices == [("2022-01-03", 7.0, None), ("2022-01-04", None, 0.02)]
    duplicates = quality.duplicate_prices(spark, source, settings)
    assert rows_of(duplicates, "dataset", "kept") == [
        ("quotes", True),
        ("rates", False),
    ]


def test_annual_ranking_includes_ties_and_starts_from_prior_year_close(spark, tmp_path):
    closes = {
        "A.SA": [10.0, 11.0, 12.0],
        "B.SA": [5.0, 3.0, 6.0],
        "C.SA": [10.0, 5.0, 5.0],
        "D.SA": [0.0, 1.0, 1.0],
    }
    quotes = [
        quote
        for ticker, values in closes.items()
        for quote in make_quote_history(ticker, values, date(2022, 12, 30))
    ]
    source = write_feeds(tmp_path, listings_raw=listed(*"ABCD"), quotes_raw=quotes)
    extremes = performance.best_worst_asset(spark, source, year=2023)
    assert rows_of(extremes, "kind", "ticker") == [
        ("best", "A.SA"),
        ("best", "B.SA"),
        ("worst", "C.SA"),
    ]
    assert rows_of(performance.count_beating_benchmark(spark, source, year=2023)) == [
        (2023, 3, None, None)
    ]


def test_prices_are_sorted_in_code_point_order(spread_out, messy_source):
    keys = [
        (row.ticker, row.date)
        for row in sorted_prices(spread_out, messy_source).collect()
    ]
    assert keys == sorted(keys)
