-- uses: parsed_rates
SELECT src_seq, valor, daily_variation FROM parsed_rates
