-- uses: parsed_rates
SELECT src_seq, data, valor FROM parsed_rates WHERE year(date) >= 2022
