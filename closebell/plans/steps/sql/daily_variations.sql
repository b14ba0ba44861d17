-- uses: build_prices
SELECT date, ticker, close, prev_close, daily_variation FROM build_prices
