-- uses: stage_quotes
SELECT * FROM stage_quotes QUALIFY row_number() OVER (PARTITION BY ticker, date ORDER BY src_seq) = 1
