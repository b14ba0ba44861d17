-- uses: asset_periods
SELECT ticker, left(period, 4)::BIGINT AS year, n_returns, return_pct, benchmark_pct, beats_benchmark
FROM asset_periods
WHERE length(period) = 4
