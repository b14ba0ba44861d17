-- uses: usable_closes
WITH averaged AS (
    SELECT ticker, date, close,
           avg(close) OVER (history ROWS 19 PRECEDING) AS short_average,
           avg(close) OVER (history ROWS 49 PRECEDING) AS long_average
    FROM usable_closes
    WINDOW history AS (PARTITION BY ticker ORDER BY date)
    QUALIFY row_number() OVER history >= 50
)
SELECT ticker, date, CASE WHEN short_average > long_average THEN 'up' ELSE 'down' END AS direction,
       close, short_average, long_average
FROM averaged
WHERE abs(short_average - long_average) > 1e-6
QUALIFY direction <> lag(direction) OVER (PARTITION BY ticker ORDER BY date)
