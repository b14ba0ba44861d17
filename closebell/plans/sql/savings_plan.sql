-- uses: usable_closes, holding_steps, first_prices, rate_coverage
WITH deposits AS (
    SELECT ticker, min(date) AS paid_on, max(max(date)) OVER (PARTITION BY ticker) AS valued_on
    FROM usable_closes
    GROUP BY ticker, year(date), month(date)
), grown AS (
    SELECT ticker, paid_on, valued_on,
           (SELECT coalesce(product(split_ratio * (close + cash) / prev_close), 1) FROM holding_steps s
            WHERE s.ticker = d.ticker AND s.date > paid_on) AS in_asset,
           (SELECT coalesce(product(1 + daily_variation), 1) FROM first_prices r
            WHERE r.ticker = 'CDI' AND r.date > paid_on AND r.date <= valued_on) AS in_benchmark
    FROM deposits d
)
SELECT ticker, count(*) AS n_deposits, valued_on, sum(in_asset) AS asset_value,
       CASE WHEN min(paid_on) >= covered_from AND valued_on <= covered_to THEN sum(in_benchmark) END AS benchmark_value
FROM grown, rate_coverage
GROUP BY ticker, valued_on, covered_from, covered_to
