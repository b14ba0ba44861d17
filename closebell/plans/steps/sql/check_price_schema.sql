-- uses: prices_with_factors
WITH counted AS (
    UNPIVOT (SELECT count(COLUMNS(*)) FROM prices_with_factors) ON COLUMNS(*) INTO NAME column_name VALUE n_values
), totals AS (
    SELECT count(*) AS n_rows, count(*) FILTER (ticker = 'CDI' AND close IS NULL) AS n_rates FROM prices_with_factors
)
SELECT column_name, column_name IN ('date', 'ticker', 'close') AS required, n_rows, n_rows - n_values AS n_null,
       CASE WHEN column_name = 'close' THEN n_null - n_rates WHEN required THEN n_null ELSE 0 END AS n_violations
FROM counted, totals
