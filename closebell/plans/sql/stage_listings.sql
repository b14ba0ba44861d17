SELECT src_seq, country,
       CASE WHEN name NOT IN ('', 'NA', 'N/A', 'null', 'NaN') THEN name END AS name,
       CASE WHEN full_name NOT IN ('', 'NA', 'N/A', 'null', 'NaN') THEN full_name END AS full_name,
       CASE WHEN isin NOT IN ('', 'NA', 'N/A', 'null', 'NaN') THEN isin END AS isin,
       CASE WHEN currency NOT IN ('', 'NA', 'N/A', 'null', 'NaN') THEN currency END AS currency,
       symbol || '.SA' AS ticker
FROM listings_raw
WHERE country = 'brazil'
