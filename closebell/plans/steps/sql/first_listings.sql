-- uses: stage_listings
SELECT * FROM stage_listings QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY src_seq) = 1
