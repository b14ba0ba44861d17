-- uses: first_listings, first_profiles
SELECT country, name, full_name, isin, currency, ticker, city, state, industry, sector
FROM first_listings LEFT JOIN first_profiles USING (ticker)
