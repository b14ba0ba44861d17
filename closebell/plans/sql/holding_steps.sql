-- uses: usable_closes, valid_payments, valid_splits
WITH steps AS (
    SELECT ticker, date, close, volume, lag(date) OVER history AS prev_date, lag(close) OVER history AS prev_close
    FROM usable_closes
    WINDOW history AS (PARTITION BY ticker ORDER BY date)
)
SELECT *,
       (SELECT coalesce(sum(amount), 0)::DOUBLE FROM valid_payments e
        WHERE e.ticker = s.ticker AND e.date > s.prev_date AND e.date <= s.date) AS cash,
       (SELECT coalesce(product(ratio), 1) FROM valid_splits e
        WHERE e.ticker = s.ticker AND e.date > s.prev_date AND e.date <= s.date) AS split_ratio
FROM steps s
WHERE prev_date IS NOT NULL
