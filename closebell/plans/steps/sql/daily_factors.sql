-- uses: build_prices
SELECT date, ticker, close, prev_close, daily_factor FROM build_prices
