-- uses: finite_returns
WITH paired AS (
    SELECT ticker, year(date) AS year, daily_return AS y, avg(daily_return) OVER (PARTITION BY date) AS x
    FROM finite_returns
)
SELECT ticker, year, count(*) AS n_days,
       CASE WHEN count(DISTINCT x) > 1 THEN regr_slope(y, x) END AS beta,
       CASE WHEN count(DISTINCT x) > 1 THEN regr_intercept(y, x) END AS alpha,
       CASE WHEN count(DISTINCT x) > 1 AND count(DISTINCT y) > 1 THEN corr(y, x) ^ 2 END AS r_squared
FROM paired
GROUP BY ticker, year
HAVING count(*) >= 20
