-- uses: holding_steps, first_prices, rate_coverage
WITH years AS (
    SELECT ticker, year(date) AS year, min(prev_date) AS held_from, max(date) AS held_to,
           100 * (product(split_ratio * (close + cash) / prev_close) - 1) AS total_return_pct
    FROM holding_steps
    GROUP BY ALL
), compared AS (
    SELECT years.*, CASE WHEN held_from >= covered_from AND held_to <= covered_to THEN
               (SELECT 100 * (coalesce(product(1 + daily_variation), 1) - 1) FROM first_prices r
                WHERE r.ticker = 'CDI' AND r.date > held_from AND r.date <= held_to) END AS benchmark_pct
    FROM years, rate_coverage
)
SELECT *, round(total_return_pct, 8) > round(benchmark_pct, 8) AS beats_benchmark FROM compared
