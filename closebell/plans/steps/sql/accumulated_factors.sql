-- uses: prices_with_factors
SELECT date, ticker, COLUMNS('accumulated') FROM prices_with_factors
