-- uses: usable_closes, first_prices
SELECT q.date, count(*) AS n_quoted, if(r.date IS NULL, 'no_rate', 'unreadable_rate') AS reason
FROM usable_closes q LEFT JOIN first_prices r ON r.date = q.date AND r.ticker = 'CDI'
WHERE isodow(q.date) <= 5 AND r.daily_variation IS NULL
GROUP BY ALL
