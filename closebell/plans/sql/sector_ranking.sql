-- uses: asset_periods, build_registry
SELECT sector, count(*) AS n_assets, avg(return_pct) AS mean_return_pct,
       sum(beats_benchmark::INTEGER)::BIGINT AS n_beating,
       rank() OVER (ORDER BY round(avg(return_pct), 8) DESC) AS sector_rank
FROM asset_periods JOIN build_registry USING (ticker)
WHERE period = '2022' AND return_pct IS NOT NULL
GROUP BY sector
