-- uses: asset_periods
WITH assets AS (SELECT * FROM asset_periods WHERE period = '2022' AND return_pct IS NOT NULL)
SELECT 'best' AS kind, ticker, return_pct FROM assets QUALIFY rank() OVER (ORDER BY round(return_pct, 8) DESC) = 1
UNION ALL
SELECT 'worst', ticker, return_pct FROM assets QUALIFY rank() OVER (ORDER BY round(return_pct, 8)) = 1
