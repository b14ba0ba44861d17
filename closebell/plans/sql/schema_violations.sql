-- uses: build_registry, check_price_schema
WITH counted AS (
    UNPIVOT (SELECT count(*) AS n_rows, count(COLUMNS(*)) FROM build_registry)
    ON COLUMNS(* EXCLUDE (n_rows)) INTO NAME column_name VALUE n_values
)
SELECT 'registry' AS table_name, column_name, column_name = 'ticker' AS required, n_rows,
       n_rows - n_values AS n_null, CASE WHEN required THEN n_null ELSE 0 END AS n_violations
FROM counted
UNION ALL
SELECT 'prices', * FROM check_price_schema WHERE column_name <> 'prev_close' AND column_name NOT LIKE '%variation'
