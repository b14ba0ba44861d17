-- uses: holding_steps, build_registry
WITH assets AS (
    SELECT ticker, year(date) AS year, 100 * sum(cash / close) AS yield_pct FROM holding_steps GROUP BY ALL
)
SELECT year, sector, count(*) AS n_assets, count(*) FILTER (yield_pct > 0) AS n_payers,
       avg(yield_pct) AS mean_yield_pct, max(yield_pct) AS max_yield_pct
FROM assets JOIN build_registry USING (ticker)
GROUP BY year, sector
