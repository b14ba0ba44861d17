-- uses: usable_closes, market_days
WITH spans AS (SELECT ticker, min(date) AS first_date, max(date) AS last_date FROM usable_closes GROUP BY ticker),
grid AS (SELECT ticker, date FROM spans JOIN market_days ON date BETWEEN first_date AND last_date)
SELECT g.ticker, g.date, q.close, q.date AS quote_date, q.date < g.date AS is_filled
FROM grid g ASOF JOIN usable_closes q ON g.ticker = q.ticker AND g.date >= q.date
