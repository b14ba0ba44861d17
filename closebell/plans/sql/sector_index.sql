-- uses: finite_returns, build_registry
SELECT sector, date, count(*) AS n_assets, avg(daily_return) AS mean_return,
       100 * product(1 + avg(daily_return)) OVER (PARTITION BY sector ORDER BY date) AS index_level
FROM finite_returns JOIN build_registry USING (ticker)
GROUP BY sector, date
