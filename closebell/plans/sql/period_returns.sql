-- uses: build_prices
WITH labelled AS (SELECT *, unnest([left(date, 7), left(date, 4)]) AS period FROM build_prices)
SELECT ticker, period, count(daily_variation) AS n_returns,
       nullif(100 * (product(1 + daily_variation) - 1), 'NaN'::DOUBLE) AS return_pct
FROM labelled
GROUP BY ticker, period
