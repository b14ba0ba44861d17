-- uses: read_history_files, stage_listings
SELECT ticker, date, close, volume
FROM read_history_files
WHERE close IS NOT NULL AND date >= DATE '2022-01-03' AND ticker IN (SELECT ticker FROM stage_listings)
QUALIFY row_number() OVER (PARTITION BY ticker, date ORDER BY file_id DESC, line_no) = 1
