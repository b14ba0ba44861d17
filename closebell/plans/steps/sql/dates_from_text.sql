-- uses: first_prices
SELECT strftime(date, '%Y-%m-%d') AS date_text, ticker, date FROM first_prices
