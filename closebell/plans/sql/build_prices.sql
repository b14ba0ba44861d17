-- uses: first_prices
WITH lagged AS (
    SELECT *, lag(close) OVER (PARTITION BY ticker ORDER BY date) AS prev_close FROM first_prices
), varied AS (
    SELECT *,
           CASE WHEN prev_close = 0 THEN close * 'inf'::DOUBLE ELSE close / prev_close END AS quotient,
           CASE WHEN NOT isnan(quotient) THEN quotient END AS ratio,
           CASE WHEN ticker = 'CDI' THEN daily_variation ELSE ratio - 1 END AS variation
    FROM lagged
), grown AS (
    SELECT *,
           product(1 + variation) OVER (PARTITION BY ticker, year(date), month(date) ORDER BY date) AS in_month,
           product(1 + variation) OVER (PARTITION BY ticker, year(date) ORDER BY date) AS in_year
    FROM varied
)
SELECT date::VARCHAR AS date, ticker, close, volume, variation AS daily_variation, prev_close,
       coalesce(ratio, 1) AS daily_factor, year(date) AS year, month(date) AS month, day(date) AS day,
       CASE WHEN variation IS NOT NULL AND NOT isnan(in_month)
            THEN 100 * (in_month - 1) END AS month_accumulated_variation,
       CASE WHEN variation IS NOT NULL AND NOT isnan(in_year)
            THEN 100 * (in_year - 1) END AS year_accumulated_variation
FROM grown
