-- uses: build_prices
SELECT date, ticker, close, prev_close FROM build_prices
