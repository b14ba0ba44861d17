"""Tests that approximate aggregations stay within their error bounds."""

import math

import pandas as pd
import pytest

from closebell.plans import estimates
from tests.support import get_data_dir, run_sql, run_reference_sql_as_pandas


@pytest.fixture(params=["generated", "messy"])
def source(request, messy_source):
    return get_data_dir("sf0.1") if request.param == "generated" else messy_source


def test_approx_quantiles_are_within_rank_error_bound(spread_out, source):
    returns = run_reference_sql_as_pandas(source, "finite_returns").merge(
        run_reference_sql_as_pandas(source, "build_registry"), on="ticker"
    )
    months = pd.to_datetime(returns.date).dt.to_period("M")
    groups = returns.groupby([returns.sector.fillna(""), months]).daily_return
    rows = estimates.approx_return_quantiles(spread_out, source).collect()
    assert len(rows) == groups.ngroups
    for sector, period, n, *quantiles in rows:
        sorted_returns = sorted(groups.get_group((sector or "", pd.Period(period))))
        assert n == len(sorted_returns) and quantiles == sorted(quantiles)
        for level, estimate in zip(
            (0.01, 0.05, 0.5, 0.95, 0.99), quantiles, strict=True
        ):
            min_rank = max(math.floor((level - 0.002) * n), 1)
            max_rank = min(math.ceil((level + 0.002) * n) + 1, n)
            assert (
                sorted_returns[min_rank - 1] <= estimate <= sorted_returns[max_rank - 1]
            )


def test_active_ticker_counts_are_within_three_percent(spread_out, source):
    exact = run_sql(
        source,
        """
        SELECT period, count(*) AS n_rows, count(DISTINCT ticker) AS n_tickers
        FROM quotes_raw, unnest([date::VARCHAR, strftime(date, '%Y-%m'), strftime(date, '%Y'), 'all']) AS p (period)
        WHERE date IS NOT NULL AND ticker IS NOT NULL AND volume > 0
        GROUP BY period
        ORDER BY period
        """,
    )
    expected = [
        (row["period"], row["n_rows"], pytest.approx(row["n_tickers"], rel=0.03))
        for row in exact.to_pylist()
    ]
    assert (
        sorted(
            map(tuple, estimates.approx_active_tickers(spread_out, source).collect())
        )
        == expected
    )


def test_heavy_hitters_include_all_frequent_tickers_and_no_rare_ones(
    spread_out, source
):
    exact = run_sql(
        source,
        """
        SELECT strftime(fetched_at, '%Y-%m') AS period, ticker, count(*) AS n_rows,
               (sum(count(*)) OVER (PARTITION BY period))::BIGINT AS total
        FROM quotes_raw
        WHERE ticker IS NOT NULL
        GROUP BY period, ticker
        """,
    )
    heavy_hitters = {
        row[:2]: row[2:]
        for row in estimates.approx_heavy_tickers(spread_out, source).collect()
    }
    assert heavy_hitters
    for period, ticker, n_rows, total in exact.to_pandas().itertuples(index=False):
        if (period, ticker) in heavy_hitters:
            assert n_rows >= 0.01 * total
            assert heavy_hitters.pop((period, ticker)) == (
                pytest.approx(n_rows, abs=0.002 * total),
                total,
            )
        else:
            assert n_rows < 0.02 * total
    assert not heavy_hitters
