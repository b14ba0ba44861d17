-- uses: best_worst_asset, count_beating_benchmark, top_dividend_payer, sector_ranking
WITH answers AS (
    SELECT kind || '_asset' AS question, ticker AS subject, return_pct AS value FROM best_worst_asset
    UNION ALL SELECT 'beating_benchmark', 'CDI', n_beating FROM count_beating_benchmark
    UNION ALL SELECT 'top_dividend_payer', ticker, total_amount::DOUBLE FROM top_dividend_payer WHERE period = 'all'
    UNION ALL SELECT 'sector_by_return', sector, mean_return_pct FROM sector_ranking
    UNION ALL SELECT 'sector_by_assets', sector, n_assets FROM sector_ranking
    UNION ALL SELECT 'sector_by_beating', sector, n_beating FROM sector_ranking
)
SELECT *, if(value IS NULL, NULL, rank() OVER (PARTITION BY question ORDER BY round(value, 8) DESC)) AS place
FROM answers
