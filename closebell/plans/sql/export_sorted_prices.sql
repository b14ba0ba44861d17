-- uses: build_prices
SELECT row_number() OVER (ORDER BY ticker, date) AS row_no, ticker, date, close, daily_variation FROM build_prices
