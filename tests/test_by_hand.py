"""Tests for analytics jobs on small datasets with hand-computed results, independent of the reference SQL."""

import json
from datetime import date
from decimal import Decimal
from itertools import accumulate, count
from operator import mul

import pytest
from pyspark.errors import PySparkException
from pytest import approx

from closebell.analytics import income as income_analytics
from closebell.plans import companies, income, performance, quality, risk
from tests.support import make_quote_history, write_feeds, listed, rows_of, weekdays

DAYS = weekdays(600)
JANUARY = date(2022, 1, 3)
FEBRUARY = date(2022, 2, 1)
MARCH = date(2022, 3, 1)


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a job on the given feeds, with symbols A to F listed by default."""
    run_ids = count()

    def run_job(job, *columns, options=None, **feeds):
        source = write_feeds(
            tmp_path / str(next(run_ids)),
            **{"listings_raw": listed(*"ABCDEF"), **feeds},
        )
        return rows_of(job(spark, source, **(options or {})), *columns)

    return run_job


def rates(days, percent="1"):
    return [{"data": f"{day:%d/%m/%Y}", "valor": percent} for day in days]


def quotes(ticker, closes, volume=100):
    return [
        {"ticker": ticker, "date": day, "close": close, "volume": volume}
        for day, close in closes.items()
    ]


def make_dividend(ticker, day, amount):
    return {"ticker": ticker, "date": day, "amount": Decimal(amount)}


def split(ticker, day, ratio):
    return {"ticker": ticker, "date": day, "ratio": ratio}


def sectors(**sector_by_symbol):
    return [
        {
            "requested_ticker": f"{symbol}.SA",
            "payload": json.dumps({"symbol": f"{symbol}.SA", "sector": sector}),
        }
        for symbol, sector in sector_by_symbol.items()
    ]


def test_liquidity_includes_trading_days_without_quotes(run):
    trading_days = DAYS[:250]
    quote_rows = [
        *quotes("A.SA", dict.fromkeys(trading_days, 10.0)),
        *quotes("B.SA", dict.fromkeys([*trading_days[:240:10], trading_days[-1]], 5.0)),
        *quotes("C.SA", dict.fromkeys(trading_days[200:], 5.0), volume=0),
        *quotes("D.SA", {trading_days[0]: 10.0, trading_days[19]: 20.0}, volume=50_000),
        *quotes("E.SA", dict.fromkeys(trading_days[:19], 5.0)),
    ]
    assert run(
        risk.liquidity_profile, quotes_raw=quote_rows, rates_raw=rates(trading_days)
    ) == [
        ("A.SA", 2022, 250, 1.0, 1000.0, 0.0),
        ("B.SA", 2022, 250, 0.1, 500.0, 0.0),
        ("C.SA", 2022, 50, 0.0, None, None),
        ("D.SA", 2022, 20, 0.1, 750_000.0, approx(1.0)),
    ]


def test_traded_share_is_zero_for_suspended_year(run):
    quote_rows = [
        *quotes("A.SA", dict.fromkeys(DAYS, 1.0)),
        *quotes("B.SA", {DAYS[0]: 1.0, DAYS[-1]: 1.0}),
    ]
    traded_shares = run(
        risk.liquidity_profile,
        "ticker",
        "year",
        "traded_share",
        quotes_raw=quote_rows,
        rates_raw=rates(DAYS),
    )
    assert traded_shares[3:] == [
        ("B.SA", 2022, 1 / 260),
        ("B.SA", 2023, 0.0),
        ("B.SA", 2024, 1 / 80),
    ]


def test_split_audit(run):
    quote_rows = [
        *make_quote_history("A.SA", [105.0, 100.0]),
        *make_quote_history("B.SA", [50.0, 50.1, 50.0, 50.0]),
        *quotes("C.SA", {DAYS[0]: 60.0, DAYS[9]: 10.0}),
        *make_quote_history("D.SA", [100.0, 108.0, 99.0, 107.0, 102.0]),
        *make_quote_history("E.SA", [90.0, 45.0, 9.0]),
    ]
    splits = [
        split("A.SA", DAYS[1], 0.952),
        split("B.SA", DAYS[3], 1.1),
        *[split("C.SA", DAYS[3], 2.0), split("C.SA", DAYS[6], 3.0)],
        split("D.SA", DAYS[4], 1.05),
        *[split("E.SA", day, 2.0) for day in DAYS[:4]],
    ]
    verdicts = [
        row[-1]
        for row in run(quality.split_audit, quotes_raw=quote_rows, splits_raw=splits)
    ]
    assert verdicts[:5] == [
        "inverted",
        "contradicted",
        "confirmed",
        "confirmed",
        "inconclusive",
    ]
    assert verdicts[5:] == ["unquoted", "confirmed", "contradicted", "unquoted"]


@pytest.mark.parametrize(
    ("rate_days", "comparison", "benchmark_value"),
    [
        ([DAYS[1], FEBRUARY, MARCH], (approx(33.1), False), approx(1.331 + 1.1 + 1)),
        ([], (None, None), None),
        ([DAYS[1], FEBRUARY], (None, None), None),
        ([FEBRUARY, MARCH], (None, None), None),
    ],
    ids=["covered", "no rates", "rates end early", "rates start late"],
)
def test_benchmark_requires_rates_for_full_holding_period(
    run, rate_days, comparison, benchmark_value
):
    feeds = {
        "quotes_raw": quotes("A.SA", {JANUARY: 10.0, FEBRUARY: 4.0, MARCH: 5.0}),
        "splits_raw": [split("A.SA", FEBRUARY, 2.0)],
        "dividends_raw": [make_dividend("A.SA", MARCH, "1")],
        "rates_raw": rates(rate_days, "10"),
    }
    assert run(income.holding_vs_benchmark, **feeds) == [
        ("A.SA", 2022, JANUARY, MARCH, approx(20.0), *comparison)
    ]
    assert run(income.savings_plan, **feeds) == [
        ("A.SA", 3, MARCH, approx(1.2 + 1.5 + 1), benchmark_value)
    ]


def test_total_returns_and_sector_dividends(run):
    feeds = {
        "quotes_raw": [
            *make_quote_history("A.SA", [100.0, None, 40.0, 50.0]),
            *make_quote_history("B.SA", [10.0, 10.0]),
            *make_quote_history("C.SA", [10.0, 20.0]),
            *make_quote_history("D.SA", [10.0]),
        ],
        "splits_raw": [split("A.SA", DAYS[1], 2.0), split("A.SA", DAYS[1], 0.5)],
        "dividends_raw": [
            *[
                make_dividend("A.SA", DAYS[0], "9"),
                make_dividend("A.SA", DAYS[1], "4"),
                make_dividend("A.SA", DAYS[1], "4"),
            ],
            *[make_dividend("A.SA", DAYS[2], "6"), make_dividend("C.SA", DAYS[1], "1")],
        ],
        "profiles_raw": sectors(A="Mills", B="Mills"),
    }
    assert run(income.total_returns, **feeds) == [
        ("A.SA", 2022, 2, approx(0.0), approx(25.0)),
        ("B.SA", 2022, 1, 0.0, 0.0),
        ("C.SA", 2022, 1, 100.0, approx(110.0)),
    ]
    assert run(income.sector_dividends, **feeds) == [
        (2022, None, 1, 1, 5.0, 5.0),
        (2022, "Mills", 2, 1, 12.5, 25.0),
    ]


def test_holding_irr_raises_when_solver_does_not_converge(run, monkeypatch):
    feeds = {
        "quotes_raw": quotes("A.SA", {JANUARY: 100.0, date(2024, 1, 3): 100.0}),
        "dividends_raw": [
            make_dividend("A.SA", date(2023, 1, 3), "50"),
            make_dividend("A.SA", date(2024, 1, 3), "50"),
        ],
    }
    assert run(income.holding_irr, **feeds) == [("A.SA", 730, approx(50.0))]
    monkeypatch.setattr(income_analytics, "_NEWTON_STEPS", 1)
    with pytest.raises(PySparkException, match="A.SA did not converge"):
        run(income.holding_irr, **feeds)


def test_top_dividend_payer_keeps_ties_and_deduplicates_payments(run):
    later_date = date(2023, 5, 2)
    payments = [
        *[
            make_dividend("A.SA", JANUARY, "1"),
            make_dividend("A.SA", JANUARY, "1"),
            make_dividend("A.SA", JANUARY, "2"),
        ],
        *[
            make_dividend("B.SA", MARCH, "3"),
            make_dividend("B.SA", later_date, "0.5"),
            make_dividend("C.SA", later_date, "1"),
        ],
        *[
            make_dividend("C.SA", later_date, "-4"),
            make_dividend("UNLISTED.SA", later_date, "99"),
        ],
    ]
    assert run(income.top_dividend_payer, dividends_raw=payments) == [
        ("2022", "A.SA", 3, 2),
        ("2022", "B.SA", 3, 1),
        ("2023", "C.SA", 1, 1),
        ("all", "B.SA", Decimal("3.5"), 2),
    ]


def test_max_drawdown_uses_latest_peak_and_earliest_trough(run):
    quote_rows = [
        *make_quote_history("A.SA", [10.0, 9.0, 10.0, 5.0, 0.0, 10.0, 20.0, 10.0]),
        *make_quote_history("B.SA", [4.0, 3.0, 3.9]),
        *make_quote_history("C.SA", [1.0, 1.0, 2.0]),
    ]
    assert run(risk.max_drawdown, quotes_raw=quote_rows) == [
        ("A.SA", -50.0, DAYS[2], DAYS[3], DAYS[5]),
        ("B.SA", -25.0, DAYS[0], DAYS[1], None),
        ("C.SA", 0.0, None, None, None),
    ]


def test_market_beta_uses_equal_weighted_market_return(run):
    def make_closes(beta, alpha):
        return accumulate(
            (1 + alpha + beta * market_return for market_return in [0.01, -0.02] * 10),
            mul,
            initial=100.0,
        )

    quote_rows = [
        *make_quote_history("A.SA", make_closes(4, 0.003)),
        *make_quote_history("B.SA", make_closes(-1, -0.003)),
        *make_quote_history("C.SA", make_closes(0, 0)),
    ]
    assert run(
        risk.market_beta,
        quotes_raw=[*quote_rows, *make_quote_history("D.SA", [1.0, 2.0], start=MARCH)],
    ) == [
        ("A.SA", 2022, 20, approx(4), approx(0.003), approx(1)),
        ("B.SA", 2022, 20, approx(-1), approx(-0.003), approx(1)),
        ("C.SA", 2022, 20, 0.0, 0.0, None),
    ]


def test_sector_ranking_supports_ties_and_configurable_metric(run):
    last_closes = {
        "A.SA": 130.0,
        "B.SA": 110.0,
        "C.SA": 120.0,
        "D.SA": 90.0,
        "E.SA": None,
    }
    feeds = {
        "quotes_raw": [
            row
            for ticker, close in last_closes.items()
            for row in make_quote_history(ticker, [100.0, close])
        ],
        "profiles_raw": sectors(A="Mills", B="Mills", C="Ports", E="Farms"),
        "rates_raw": rates([JANUARY], "10"),
    }
    assert run(performance.sector_ranking, **feeds) == [
        (None, 1, approx(-10), 0, 3),
        ("Mills", 2, approx(20), 1, 1),
        ("Ports", 1, approx(20), 1, 1),
    ]
    ranks_by_asset_count = run(
        performance.sector_ranking,
        "sector",
        "sector_rank",
        options={"by": "n_assets"},
        **feeds,
    )
    assert ranks_by_asset_count == [(None, 2), ("Mills", 1), ("Ports", 2)]
    assert run(performance.sector_ranking, options={"year": 2023}, **feeds) == []


def test_price_spikes_flags_only_moves_that_revert(run):
    quote_rows = [
        *make_quote_history("A.SA", [90.0, 4.0, 27.0, 9.0, 9.0, 1.0, 1.0]),
        *make_quote_history("B.SA", [9.0, None, 3.0, 16.0]),
    ]
    assert run(quality.price_spikes, quotes_raw=quote_rows) == [
        ("A.SA", DAYS[1], 4.0, 90.0, 27.0, approx((90 * 27) ** 0.5)),
        ("A.SA", DAYS[2], 27.0, 4.0, 9.0, 6.0),
        ("B.SA", DAYS[2], 3.0, 9.0, 16.0, 12.0),
    ]


def test_unmatched_tickers_and_missing_rate_days(run):
    sunday = date(2022, 1, 9)
    quote_rows = [
        *quotes("A.SA", dict.fromkeys([*DAYS[:3], sunday], 1.0)),
        *make_quote_history("B.SA", [1.0, 1.0]),
        *make_quote_history(" a.sa", [1.0, 1.0]),
        *make_quote_history("ZZ.SA", [1.0]),
    ]
    assert run(quality.unmatched_tickers, quotes_raw=quote_rows) == [
        (" a.sa", 2, DAYS[0], DAYS[1], "A.SA"),
        ("ZZ.SA", 1, DAYS[0], DAYS[0], None),
    ]
    missing_days = run(
        quality.missing_rate_days,
        quotes_raw=quote_rows,
        rates_raw=rates(DAYS[:1]) + rates(DAYS[1:2], "n/a"),
    )
    assert missing_days == [(DAYS[1], 2, "unreadable_rate"), (DAYS[2], 1, "no_rate")]


def test_stitched_history_prefers_most_recently_quoted_ticker(run):
    listings = [{**row, "isin": "SAME"} for row in listed("A", "B")] + listed("C")
    quote_rows = [
        *make_quote_history("B.SA", [1.0, 2.0]),
        *make_quote_history("A.SA", [20.0, 30.0], start=DAYS[1]),
        *make_quote_history("C.SA", [5.0]),
    ]
    assert run(
        companies.stitched_histories, listings_raw=listings, quotes_raw=quote_rows
    ) == [
        ("A.SA", DAYS[0], "B.SA", 1.0, False),
        ("A.SA", DAYS[1], "A.SA", 20.0, True),
        ("A.SA", DAYS[2], "A.SA", 30.0, False),
    ]
