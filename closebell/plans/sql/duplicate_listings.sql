-- uses: stage_listings
SELECT src_seq, ticker, name, isin, count(*) OVER copies AS n_copies, src_seq = min(src_seq) OVER copies AS kept
FROM stage_listings
WINDOW copies AS (PARTITION BY ticker)
QUALIFY n_copies > 1
