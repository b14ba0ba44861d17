-- uses: stage_listings
SELECT src_seq, date, ticker, CASE WHEN NOT isnan(close) THEN close END AS close, volume
FROM quotes_raw
WHERE date >= DATE '2022-01-03' AND ticker IN (SELECT ticker FROM stage_listings)
