-- uses: usable_closes
WITH tracked AS (
    SELECT *, max(close) OVER (PARTITION BY ticker ORDER BY date) AS high FROM usable_closes
), troughs AS (
    SELECT ticker, high, close / high AS ratio, CASE WHEN close < high THEN date END AS trough_date
    FROM tracked
    QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY round(close / high, 10), date) = 1
)
SELECT ticker, 100 * (ratio - 1) AS drawdown_pct,
       max(date) FILTER (date < trough_date AND close = high) AS peak_date, trough_date,
       min(date) FILTER (date > trough_date AND close >= high) AS recovery_date
FROM troughs JOIN usable_closes USING (ticker)
GROUP BY ticker, ratio, trough_date
