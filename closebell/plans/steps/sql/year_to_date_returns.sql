-- uses: build_prices
SELECT date, ticker, daily_variation, year_accumulated_variation FROM build_prices
