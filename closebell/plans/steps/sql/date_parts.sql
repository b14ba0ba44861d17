-- uses: build_prices
SELECT date, ticker, year, month, day FROM build_prices
