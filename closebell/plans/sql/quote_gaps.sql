-- uses: usable_closes, market_days
WITH steps AS (
    SELECT ticker, date, close, lead(date) OVER history AS next_date, lead(close) OVER history AS next_close
    FROM usable_closes
    WINDOW history AS (PARTITION BY ticker ORDER BY date)
)
SELECT ticker, min(m.date) AS gap_start, max(m.date) AS gap_end, count(*) AS n_days,
       close AS close_before, next_close AS close_after
FROM steps s JOIN market_days m ON m.date > s.date AND m.date < s.next_date
GROUP BY ticker, s.date, close, next_close
