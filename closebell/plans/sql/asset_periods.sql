-- uses: period_returns
SELECT a.ticker, a.period, a.n_returns, CASE WHEN isfinite(a.return_pct) THEN a.return_pct END AS return_pct,
       b.return_pct AS benchmark_pct,
       CASE WHEN isfinite(a.return_pct) THEN round(a.return_pct, 8) > round(b.return_pct, 8) END AS beats_benchmark
FROM period_returns a LEFT JOIN period_returns b ON b.period = a.period AND b.ticker = 'CDI'
WHERE a.ticker <> 'CDI'
