-- uses: daily_quotes
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY date)
              - row_number() OVER (PARTITION BY ticker, close ORDER BY date) AS run
    FROM daily_quotes
)
SELECT ticker, min(date) AS run_start, max(date) AS run_end, count(*) AS n_rows, close,
       coalesce(sum(volume) FILTER (volume > 0), 0)::BIGINT AS total_volume
FROM numbered
WHERE isfinite(close)
GROUP BY ticker, close, run
HAVING count(*) >= 5
