-- uses: parsed_rates
SELECT src_seq, date, ticker, daily_variation FROM parsed_rates WHERE year(date) >= 2022
