-- uses: build_prices
SELECT date, ticker, daily_variation, ticker <> 'CDI' AS is_computed FROM build_prices
