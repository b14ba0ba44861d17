-- uses: build_prices
SELECT date, ticker, daily_variation, 1 + daily_variation AS factor, 100 * daily_variation AS percent FROM build_prices
