-- uses: build_prices
SELECT *,
       1 + month_accumulated_variation / 100 AS month_accumulated_factor,
       1 + year_accumulated_variation / 100 AS year_accumulated_factor
FROM build_prices
