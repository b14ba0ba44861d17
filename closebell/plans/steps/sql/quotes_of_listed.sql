-- uses: read_quote_feed, stage_listings
SELECT * FROM read_quote_feed WHERE ticker IN (SELECT ticker FROM stage_listings)
