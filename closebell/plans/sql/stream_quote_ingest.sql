-- uses: stage_quotes
SELECT ticker, date, src_seq, close, volume, count(*) OVER copies AS n_copies
FROM stage_quotes
WINDOW copies AS (PARTITION BY ticker, date)
QUALIFY src_seq = min(src_seq) OVER copies
