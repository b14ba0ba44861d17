-- uses: finite_returns
SELECT ticker, date, daily_return,
       CASE WHEN row_number() OVER history >= 21
            THEN sqrt(252) * stddev_samp(daily_return) OVER (history ROWS 20 PRECEDING) END AS volatility_21,
       CASE WHEN row_number() OVER history >= 63
            THEN sqrt(252) * stddev_samp(daily_return) OVER (history ROWS 62 PRECEDING) END AS volatility_63
FROM finite_returns
WINDOW history AS (PARTITION BY ticker ORDER BY date)
