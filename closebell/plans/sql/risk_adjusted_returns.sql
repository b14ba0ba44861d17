-- uses: finite_returns, stage_rates
WITH rates AS (
    SELECT date, daily_variation FROM stage_rates QUALIFY row_number() OVER (PARTITION BY date ORDER BY src_seq) = 1
), excesses AS (
    SELECT ticker, year(date) AS year, daily_return - daily_variation AS excess
    FROM finite_returns JOIN rates USING (date)
    WHERE daily_variation IS NOT NULL
), years AS (
    SELECT ticker, year, count(*) AS n_days, avg(excess) AS mean_excess,
           stddev_samp(excess) AS deviation, sqrt(avg(least(excess, 0) ^ 2)) AS downside
    FROM excesses
    GROUP BY ticker, year
)
SELECT ticker, year, n_days, mean_excess,
       CASE WHEN deviation >= 1e-9 THEN sqrt(252) * mean_excess / deviation END AS sharpe,
       CASE WHEN downside >= 1e-9 THEN sqrt(252) * mean_excess / downside END AS sortino
FROM years
WHERE n_days >= 20
