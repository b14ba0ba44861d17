-- uses: answered_lookups
SELECT src_seq, requested_ticker, ticker FROM answered_lookups
