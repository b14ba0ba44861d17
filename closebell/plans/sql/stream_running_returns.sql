-- uses: build_prices
SELECT ticker, left(date, 7) AS period, count(*) OVER this_month AS n_days, date::DATE AS last_date, close,
       month_accumulated_variation, year_accumulated_variation
FROM build_prices
WHERE ticker <> 'CDI'
WINDOW this_month AS (PARTITION BY ticker, year, month)
QUALIFY date = max(date) OVER this_month
