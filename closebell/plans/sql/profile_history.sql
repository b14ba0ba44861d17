-- uses: answered_lookups
WITH lookups AS (
    SELECT *, [city, state, industry, sector] AS details
    FROM answered_lookups
    WHERE ticker IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY ticker, fetched_at ORDER BY src_seq DESC) = 1
), marked AS (
    SELECT *, details IS DISTINCT FROM lag(details) OVER (PARTITION BY ticker ORDER BY fetched_at) AS starts
    FROM lookups
), numbered AS (
    SELECT *, count(*) FILTER (starts) OVER (PARTITION BY ticker ORDER BY fetched_at) AS version_no FROM marked
)
SELECT ticker, version_no, city, state, industry, sector, min(fetched_at) AS valid_from,
       lead(min(fetched_at)) OVER (PARTITION BY ticker ORDER BY version_no) AS valid_to, count(*) AS n_lookups
FROM numbered
GROUP BY ticker, version_no, city, state, industry, sector
