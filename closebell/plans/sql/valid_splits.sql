SELECT ticker, date, ratio
FROM splits_raw
WHERE ticker IS NOT NULL AND date IS NOT NULL AND ratio > 0 AND isfinite(ratio)
QUALIFY row_number() OVER (PARTITION BY ticker, date ORDER BY src_seq) = 1
