-- uses: read_quote_feed, daily_quotes
SELECT * EXCLUDE (fetched_at) FROM read_quote_feed WHERE src_seq IN (SELECT src_seq FROM daily_quotes)
