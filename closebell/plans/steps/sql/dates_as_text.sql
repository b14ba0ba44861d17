-- uses: daily_quotes
SELECT ticker, date, strftime(date, '%Y-%m-%d') AS date_text FROM daily_quotes
