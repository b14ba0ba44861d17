-- uses: finite_returns
WITH years AS (
    SELECT ticker, year(date) AS year, count(*) AS n_days, list(daily_return ORDER BY daily_return) AS ascending,
           first(date ORDER BY daily_return, date) AS worst_date, (count(*) + 19) // 20 AS k
    FROM finite_returns
    GROUP BY ticker, year(date)
)
SELECT ticker, year, n_days, -100 * ascending[k] AS var_pct, -100 * list_avg(ascending[:k]) AS shortfall_pct, worst_date
FROM years
WHERE n_days >= 20
