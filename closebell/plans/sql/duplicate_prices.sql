-- uses: stack_quotes_and_rates
SELECT * EXCLUDE (volume), count(*) OVER (PARTITION BY date, ticker) AS n_copies,
       row_number() OVER (PARTITION BY date, ticker ORDER BY dataset, src_seq) = 1 AS kept
FROM stack_quotes_and_rates
QUALIFY n_copies > 1
