-- uses: period_returns, asset_periods
WITH benchmark AS (
    SELECT max(return_pct) AS benchmark_pct FROM period_returns WHERE period = '2022' AND ticker = 'CDI'
), counts AS (
    SELECT count(return_pct) AS n_assets, count(*) FILTER (beats_benchmark) AS n_beating
    FROM asset_periods
    WHERE period = '2022'
)
SELECT 2022::BIGINT AS year, n_assets, CASE WHEN benchmark_pct IS NOT NULL THEN n_beating END AS n_beating,
       benchmark_pct
FROM counts, benchmark
