-- uses: stage_listings
SELECT * FROM stage_listings
