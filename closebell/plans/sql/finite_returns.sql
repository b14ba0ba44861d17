-- uses: daily_quotes
WITH lagged AS (SELECT *, lag(close) OVER (PARTITION BY ticker ORDER BY date) AS prev_close FROM daily_quotes)
SELECT *, close / nullif(prev_close, 0) - 1 AS daily_return FROM lagged WHERE isfinite(daily_return)
