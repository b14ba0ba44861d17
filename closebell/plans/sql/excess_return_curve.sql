-- uses: build_prices
WITH curves AS (SELECT ticker, date::DATE AS date, year, year_accumulated_variation AS pct FROM build_prices),
benchmark AS (SELECT * FROM curves WHERE ticker = 'CDI' AND pct IS NOT NULL)
SELECT a.ticker, a.date, CASE WHEN isfinite(a.pct) THEN a.pct END AS asset_pct, b.pct AS benchmark_pct,
       asset_pct - benchmark_pct AS excess_points, 100 * asset_pct / nullif(benchmark_pct, 0) AS pct_of_benchmark
FROM curves a ASOF LEFT JOIN benchmark b ON a.year = b.year AND a.date >= b.date
WHERE a.ticker <> 'CDI'
