-- uses: read_quote_feed
SELECT * FROM read_quote_feed WHERE ticker IS NOT NULL AND date >= DATE '2022-01-03'
