-- uses: parsed_rates
SELECT src_seq, data, valor, ticker FROM parsed_rates
