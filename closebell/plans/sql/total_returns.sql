-- uses: holding_steps
SELECT ticker, year(date) AS year, count(*) AS n_steps,
       100 * (product(split_ratio * close / prev_close) - 1) AS price_return_pct,
       100 * (product(split_ratio * (close + cash) / prev_close) - 1) AS total_return_pct
FROM holding_steps
GROUP BY ALL
