-- uses: finite_returns
WITH RECURSIVE numbered AS (
    SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY date) AS step FROM finite_returns
), smoothed AS (
    SELECT ticker, date, step, daily_return, daily_return ^ 2 AS variance, NULL::DOUBLE AS earlier
    FROM numbered
    WHERE step = 1
    UNION ALL
    SELECT n.ticker, n.date, n.step, n.daily_return, 0.94 * s.variance + 0.06 * n.daily_return ^ 2, s.variance
    FROM smoothed s JOIN numbered n ON n.ticker = s.ticker AND n.step = s.step + 1
)
SELECT ticker, date, sqrt(252 * variance) AS volatility,
       CASE WHEN earlier >= 1e-12 THEN daily_return / sqrt(earlier) END AS surprise
FROM smoothed
