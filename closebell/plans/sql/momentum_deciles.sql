-- uses: month_ends
WITH entrants AS (
    SELECT m.ticker, m.period, b.close / a.close - 1 AS signal, m.close / b.close - 1 AS outcome
    FROM month_ends m
    JOIN month_ends b ON b.ticker = m.ticker AND b.month_number = m.month_number - 1
    JOIN month_ends a ON a.ticker = m.ticker AND a.month_number = m.month_number - 7
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY period ORDER BY round(signal, 8), ticker) AS place,
           count(*) OVER (PARTITION BY period) AS n
    FROM entrants
)
SELECT period, 1 + 10 * (place - 1) // n AS decile, count(*) AS n_assets,
       100 * avg(signal) AS mean_signal_pct, 100 * avg(outcome) AS mean_outcome_pct
FROM ranked
GROUP BY ALL
