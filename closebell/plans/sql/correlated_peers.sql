-- uses: finite_returns, build_registry
WITH returns AS (SELECT ticker, industry, date, daily_return FROM finite_returns JOIN build_registry USING (ticker)),
pairs AS (
    SELECT a.ticker, b.ticker AS peer, count(*) AS n_days, corr(a.daily_return, b.daily_return) AS correlation
    FROM returns a JOIN returns b USING (industry, date)
    WHERE a.ticker <> b.ticker
    GROUP BY a.ticker, b.ticker
    HAVING count(*) >= 60 AND min(a.daily_return) < max(a.daily_return) AND min(b.daily_return) < max(b.daily_return)
)
SELECT ticker, row_number() OVER (PARTITION BY ticker ORDER BY round(correlation, 8) DESC, peer) AS place,
       peer, n_days, correlation
FROM pairs
QUALIFY place <= 3
