-- uses: finite_returns
WITH centres AS (
    SELECT ticker, median(daily_return) AS median_return, mad(daily_return) AS mad
    FROM finite_returns
    GROUP BY ticker
    HAVING count(*) >= 20
)
SELECT ticker, date, daily_return, median_return, mad, (daily_return - median_return) / mad AS score
FROM finite_returns JOIN centres USING (ticker)
WHERE mad >= 1e-12 AND round(abs(score), 6) > 10
