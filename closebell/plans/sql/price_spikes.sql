-- uses: usable_closes
WITH flanked AS (
    SELECT ticker, date, close, lag(close) OVER history AS prev_close, lead(close) OVER history AS next_close
    FROM usable_closes
    WINDOW history AS (PARTITION BY ticker ORDER BY date)
)
SELECT *, sqrt(prev_close * next_close) AS suggested_close
FROM flanked
WHERE (close >= 3 * prev_close AND close >= 3 * next_close) OR (3 * close <= prev_close AND 3 * close <= next_close)
