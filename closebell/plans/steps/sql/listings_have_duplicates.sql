-- uses: duplicate_listings
SELECT count(*) > 0 AS has_duplicates FROM duplicate_listings
