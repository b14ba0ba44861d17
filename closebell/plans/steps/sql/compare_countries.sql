-- uses: first_listings, first_profiles, stage_profiles
SELECT l.ticker, l.country, p.country AS profile_country
FROM first_listings l LEFT JOIN first_profiles f USING (ticker) LEFT JOIN stage_profiles p ON p.src_seq = f.src_seq
