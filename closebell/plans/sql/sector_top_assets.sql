-- uses: asset_periods, build_registry
SELECT sector, period,
       row_number() OVER (PARTITION BY sector, period ORDER BY round(return_pct, 8) DESC, ticker) AS place,
       ticker, return_pct, count(*) OVER (PARTITION BY sector, period) AS n_assets
FROM asset_periods JOIN build_registry USING (ticker)
WHERE length(period) = 7 AND return_pct IS NOT NULL
QUALIFY place <= 5
