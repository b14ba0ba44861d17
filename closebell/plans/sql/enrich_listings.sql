-- uses: first_listings, stage_profiles
SELECT l.country, name, full_name, isin, currency, ticker, city, state, industry, sector, p.src_seq AS profile_seq
FROM first_listings l LEFT JOIN stage_profiles p USING (ticker)
