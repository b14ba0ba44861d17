-- uses: usable_closes
WITH compared AS (
    SELECT date, close, lag(close) OVER (PARTITION BY ticker ORDER BY date) AS previous,
           max(close) OVER past_year AS high, min(close) OVER past_year AS low
    FROM usable_closes
    WINDOW past_year AS (
        PARTITION BY ticker ORDER BY date RANGE BETWEEN INTERVAL 365 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING
    )
), days AS (
    SELECT date, count(*) AS n_quoted, count(*) FILTER (close > previous) AS n_up,
           count(*) FILTER (close < previous) AS n_down, count(*) FILTER (close = previous) AS n_flat,
           count(*) FILTER (close > high) AS n_new_highs, count(*) FILTER (close < low) AS n_new_lows
    FROM compared
    GROUP BY date
)
SELECT *, (sum(n_up - n_down) OVER (ORDER BY date))::BIGINT AS advance_decline_line FROM days
