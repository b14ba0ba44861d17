-- uses: build_prices
SELECT * FROM build_prices ORDER BY ticker, date
