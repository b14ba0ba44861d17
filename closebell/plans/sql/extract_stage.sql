-- uses: stage_rates, stage_listings, stage_profiles, stage_quotes
WITH feeds (dataset, n_input) AS (
    SELECT 'rates', count(*) FROM rates_raw
    UNION ALL SELECT 'listings', count(*) FROM listings_raw
    UNION ALL SELECT 'profiles', count(*) FROM profiles_raw
    UNION ALL SELECT 'quotes', count(*) FROM quotes_raw
), staged (dataset, src_seq, ticker, date) AS (
    SELECT 'rates', src_seq, ticker, date FROM stage_rates
    UNION ALL SELECT 'listings', src_seq, ticker, NULL FROM stage_listings
    UNION ALL SELECT 'profiles', src_seq, ticker, NULL FROM stage_profiles
    UNION ALL SELECT 'quotes', src_seq, ticker, date FROM stage_quotes
)
SELECT dataset, n_input, count(src_seq) AS n_staged, count(DISTINCT ticker) AS n_tickers,
       count(src_seq) - count(ticker) AS n_null_tickers, min(date) AS first_date, max(date) AS last_date
FROM feeds LEFT JOIN staged USING (dataset)
GROUP BY ALL
