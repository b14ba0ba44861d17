-- uses: build_prices
SELECT date, ticker, daily_variation, month_accumulated_variation FROM build_prices
