-- uses: stack_quotes_and_rates
SELECT date, ticker, close, volume, daily_variation
FROM stack_quotes_and_rates
QUALIFY row_number() OVER (PARTITION BY date, ticker ORDER BY dataset, src_seq) = 1
