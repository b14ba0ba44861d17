-- uses: usable_closes, finite_returns, market_days
WITH lives AS (
    SELECT ticker, min(date) AS first_date, max(date) AS last_date FROM usable_closes GROUP BY ticker
), days AS (
    SELECT ticker, date, daily_return, CASE WHEN c.volume > 0 THEN c.close * c.volume END AS traded
    FROM (SELECT ticker, date FROM lives JOIN market_days ON date BETWEEN first_date AND last_date)
    LEFT JOIN usable_closes c USING (ticker, date)
    LEFT JOIN finite_returns USING (ticker, date)
)
SELECT ticker, year(date) AS year, count(*) AS n_days, count(traded) / count(*) AS traded_share,
       median(traded) AS median_traded_value, avg(abs(daily_return) / (traded / 1e6)) AS price_impact
FROM days
GROUP BY ticker, year(date)
HAVING count(*) >= 20
