-- uses: parsed_rates
SELECT src_seq, data, date FROM parsed_rates
