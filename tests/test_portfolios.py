"""Test backtests, simulations and optimal weights against hand-calculated or brute-force results."""

from datetime import date

import numpy as np
import pandas as pd
import pytest

from closebell.plans import income, portfolios
from closebell.portfolios.minimum_variance import compute_minimum_variance_weights
from tests.support import (
    get_data_dir,
    make_quote_history,
    write_feeds,
    listed,
    rows_of,
    run_reference_sql_as_pandas,
    weekdays,
)


@pytest.fixture(params=["generated", "messy"])
def market(request, spark, spread_out, messy_source):
    """Return a Spark session and a source directory."""
    return (
        (spark, get_data_dir("sf0.01"))
        if request.param == "generated"
        else (spread_out, messy_source)
    )


def make_monthly_quotes(ticker, first_close, **closes):
    days = {
        date(2022, 1, 3): first_close,
        **{date(2022, int(month[1:]), 20): close for month, close in closes.items()},
    }
    return [
        {"ticker": ticker, "date": day, "close": close} for day, close in days.items()
    ]


def test_backtest_matches_hand_calculation(spark, tmp_path):
    quotes = [
        *make_monthly_quotes("A.SA", 10.0, m1=20.0, m2=30.0),
        *make_monthly_quotes("B.SA", 10.0, m1=12.0, m2=6.0, m5=6.0),
        *make_monthly_quotes("TIED.SA", 10.0, m1=11.0),
    ]
    rates = [
        {"data": "5/1/2022", "valor": "10.0"},
        {"data": "5/3/2022"},
        {"data": "5/4/2022", "valor": "2.0"},
    ]
    source = write_feeds(
        tmp_path,
        listings_raw=listed("A", "B", "TIED"),
        quotes_raw=quotes,
        rates_raw=rates,
    )
    expected = [
        ("2022-01", 2, 10, 1, 110 * 0.999, 110),
        ("2022-02", 1, 0, 0.5, 110 * 0.999 * 0.9995, 110),
        ("2022-03", 0, 0, 1, 110 * 0.999 * 0.9995 * 0.999, 110),
        ("2022-04", 0, 2, 0, 110 * 0.999 * 0.9995 * 0.999 * 1.02, 112.2),
        ("2022-05", 0, 0, 0, 110 * 0.999 * 0.9995 * 0.999 * 1.02, 112.2),
    ]
    assert rows_of(portfolios.portfolio_backtest(spark, source)) == [
        pytest.approx(row) for row in expected
    ]


def test_backtest_matches_iterative_monthly_rebalancing(market):
    steps = run_reference_sql_as_pandas(market[1], "step_factors")
    returns = run_reference_sql_as_pandas(market[1], "period_returns")
    steps["month"] = pd.PeriodIndex(steps.date, freq="M")
    months = pd.period_range(steps.month.min(), steps.month.max())
    monthly_growth = (
        steps.groupby(["month", "ticker"]).factor.prod().unstack().reindex(months)
    )
    rates = returns[returns.ticker == "CDI"].set_index("period").return_pct.dropna()

    holdings = pd.Series(0.0, monthly_growth.columns)
    cash = 100.0
    benchmark = 100.0
    expected = []
    for month, growth in monthly_growth.iterrows():
        rate_factor = 1 + rates.get(str(month), 0) / 100
        start_value = holdings.sum() + cash
        holdings = holdings * growth.fillna(1)
        cash = cash * rate_factor
        benchmark = benchmark * rate_factor
        gross_value = holdings.sum() + cash
        selected = growth.round(8) > round(rate_factor, 8)
        weights = selected / max(selected.sum(), 1)
        turnover = (weights - holdings / gross_value).abs().sum()
        net_value = gross_value * (1 - 0.001 * turnover)
        holdings = weights * net_value
        cash = 0.0 if selected.any() else net_value
        metrics = 100 * (gross_value / start_value - 1), turnover, net_value, benchmark
        expected.append(
            (
                str(month),
                selected.sum(),
                *(pytest.approx(metric, 1e-9, 1e-9) for metric in metrics),
            )
        )
    assert rows_of(portfolios.portfolio_backtest(*market)) == expected


def test_simulated_risk_approximates_larger_reference_simulation(market):
    steps = run_reference_sql_as_pandas(market[1], "step_factors")
    steps = steps[pd.to_datetime(steps.date).dt.weekday < 5]
    factors = (
        steps.pivot(index="date", columns="ticker", values="factor")
        .clip(0.8, 1.2)
        .fillna(1)
    )
    sectors = (
        run_reference_sql_as_pandas(market[1], "build_registry")
        .set_index("ticker")
        .sector[factors.columns]
        .fillna("")
    )
    rng, growth = np.random.default_rng(7), 1.0
    for _ in range(21):
        growth *= rng.choice(factors.to_numpy(), 100_000)

    actual = portfolios.simulate_portfolio_risk(*market).collect()
    assert len(actual) == sectors.nunique() + 1
    for row in actual:
        in_portfolio = (sectors == (row.sector or "")).to_numpy() | (
            row.grain == "market"
        )
        losses = 100 * (1 - growth[:, in_portfolio].mean(axis=1))
        assert row.n_assets == in_portfolio.sum()
        assert row.loss_probability == pytest.approx((losses > 1e-9).mean(), abs=0.015)
        for estimate, quantiles in (
            (row.var95_pct, (0.942, 0.958)),
            (row.var99_pct, (0.986, 0.994)),
        ):
            low, high = np.quantile(losses, quantiles)
            assert low - 1e-9 <= estimate <= high + 1e-9


def test_simulation_is_independent_of_partitioning(spark, spread_out, messy_source):
    left, right = (
        rows_of(portfolios.simulate_portfolio_risk(session, messy_source))
        for session in (spark, spread_out)
    )
    assert left == right


def test_single_weekday_return_is_clipped_and_always_sampled(spark, tmp_path):
    sunday_quote = {"ticker": "A.SA", "date": date(2022, 1, 9), "close": 90.0}
    quotes = [
        *make_quote_history("A.SA", [10.0, 1.0]),
        sunday_quote,
        *make_quote_history("B.SA", [5.0, 5.0]),
        *make_quote_history("C.SA", [5.0]),
    ]
    source = write_feeds(
        tmp_path, listings_raw=listed("A", "B", "C"), quotes_raw=quotes
    )
    loss = pytest.approx(100 * (1 - (0.8**21 + 1) / 2), rel=1e-12)
    expected = [(grain, None, 2, 1.0, loss, loss) for grain in ("market", "sector")]
    assert rows_of(portfolios.simulate_portfolio_risk(spark, source)) == expected


def assert_minimum_variance(actual, returns):
    """Assert that the weights minimize portfolio variance within tolerance.

    By convexity, the optimality gap is at most twice the difference between the portfolio's variance and its
    smallest covariance with any asset.
    """
    actual = actual.toPandas().set_index("ticker").sort_index()
    clipped = returns.clip(-0.2, 0.2)
    clipped = clipped.loc[
        :, (clipped.count() >= 60) & (clipped.nunique() > 1)
    ].sort_index(axis=1)
    assert list(actual.index) == list(clipped.columns)
    volatility = clipped.std().to_numpy() * 252**0.5
    centred = (clipped - clipped.mean()).fillna(0).to_numpy()
    scaled = centred / np.linalg.norm(centred, axis=0) * volatility
    weights = actual.weight.to_numpy()
    covariances = (0.9 * scaled.T @ scaled + 0.1 * np.diag(volatility**2)) @ weights
    variance = weights @ covariances

    assert weights.min() >= 0 and weights.sum() == pytest.approx(1, abs=1e-12)
    assert actual.volatility.to_numpy() == pytest.approx(volatility, rel=1e-9)
    assert actual.portfolio_volatility.to_numpy() == pytest.approx(
        variance**0.5, rel=1e-9
    )
    assert 2 * (variance - covariances.min()) <= 1e-3 * variance


def test_minimum_variance_portfolio_is_optimal(market):
    returns = run_reference_sql_as_pandas(market[1], "build_prices").query(
        "ticker != 'CDI'"
    )
    returns = returns.pivot(
        index="date", columns="ticker", values="daily_variation"
    ).replace([np.inf, -np.inf], np.nan)
    assert_minimum_variance(portfolios.minimum_variance_portfolio(*market), returns)


@pytest.mark.parametrize("n_assets", [1, 900])
def test_minimum_variance_handles_single_asset_and_rank_deficient_returns(
    spread_out, n_assets
):
    rng = np.random.default_rng(n_assets)
    samples = (
        rng.normal(size=(64, 1)) + rng.normal(size=(64, n_assets))
    ) * 10 ** rng.uniform(-3, -1, n_assets)
    samples[:, : n_assets // 3] = -samples[:, -1:]
    returns = pd.DataFrame(samples, weekdays(64)).add_prefix("T").assign(FLAT=0.5)
    rows = (
        returns.stack().rename_axis(["date", "ticker"]).reset_index(name="daily_return")
    )
    assert_minimum_variance(
        compute_minimum_variance_weights(
            spread_out.createDataFrame(rows), tolerance=1e-10
        ),
        returns,
    )


def test_event_study_matches_hand_calculation(spark, tmp_path):
    days = weekdays(5)
    source = write_feeds(
        tmp_path,
        listings_raw=listed("A", "B"),
        quotes_raw=make_quote_history("A.SA", [10.0, 10.0, None, 12.0, 6.0])
        + make_quote_history("B.SA", [1.0] * 5),
        dividends_raw=[
            {"ticker": "A.SA", "date": days[i], "amount": amount}
            for i, amount in ((1, 1), (1, 3), (3, 4))
        ],
        splits_raw=[
            {"ticker": "A.SA", "date": days[i], "ratio": ratio}
            for i, ratio in ((2, 2.0), (3, 0.5))
        ],
    )
    # A's step returns are 40%, 60% and -50%. B is flat, so half of each is abnormal return. A's two splits cancel out.
    expected = [
        ("dividend", -1, 1, 20, 20),
        ("dividend", 0, 2, 25, 45),
        ("dividend", 1, 2, 2.5, 47.5),
        ("split", -1, 1, 20, 20),
        ("split", 0, 1, 30, 50),
        ("split", 1, 1, -25, 25),
    ]
    assert rows_of(income.corporate_action_study(spark, source, reach=1)) == [
        pytest.approx(row) for row in expected
    ]
