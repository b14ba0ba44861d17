-- uses: answered_lookups
SELECT src_seq, city, state, country, industry, sector, ticker FROM answered_lookups
