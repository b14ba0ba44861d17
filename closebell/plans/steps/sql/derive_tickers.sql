SELECT src_seq, symbol, symbol || '.SA' AS ticker FROM listings_raw WHERE country = 'brazil'
