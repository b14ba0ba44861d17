-- uses: merge_quote_revisions, build_prices
WITH lagged AS (
    SELECT *, lag(close) OVER (PARTITION BY ticker ORDER BY date) AS prev_close FROM merge_quote_revisions
), varied AS (
    SELECT *,
           CASE WHEN prev_close = 0 THEN close * 'inf'::DOUBLE ELSE close / prev_close END AS quotient,
           CASE WHEN NOT isnan(quotient) THEN quotient END AS ratio
    FROM lagged
), grown AS (
    SELECT *,
           product(ratio) OVER (PARTITION BY ticker, year(date), month(date) ORDER BY date) AS in_month,
           product(ratio) OVER (PARTITION BY ticker, year(date) ORDER BY date) AS in_year
    FROM varied
)
SELECT * FROM build_prices WHERE ticker = 'CDI'
UNION ALL
SELECT date::VARCHAR, ticker, close, volume, ratio - 1, prev_close, coalesce(ratio, 1),
       year(date), month(date), day(date),
       CASE WHEN ratio IS NOT NULL AND NOT isnan(in_month) THEN 100 * (in_month - 1) END,
       CASE WHEN ratio IS NOT NULL AND NOT isnan(in_year) THEN 100 * (in_year - 1) END
FROM grown
