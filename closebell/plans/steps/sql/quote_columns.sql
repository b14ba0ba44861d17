-- uses: quotes_from_start
SELECT src_seq, date, ticker, close, volume FROM quotes_from_start
