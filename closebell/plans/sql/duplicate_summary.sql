-- uses: stage_rates, stage_listings, stage_profiles, stage_quotes
WITH keys (dataset, copies, variants) AS (
    SELECT 'rates', count(*), count(DISTINCT [daily_variation]) FROM stage_rates GROUP BY date, ticker
    UNION ALL
    SELECT 'listings', count(*), count(DISTINCT [name, full_name, isin, currency]) FROM stage_listings GROUP BY ticker
    UNION ALL
    SELECT 'profiles', count(*), count(DISTINCT [city, state, country, industry, sector])
    FROM stage_profiles GROUP BY ticker
    UNION ALL
    SELECT 'quotes', count(*), count(DISTINCT {close: close, volume: volume}) FROM stage_quotes GROUP BY date, ticker
)
SELECT dataset, coalesce(sum(copies), 0)::BIGINT AS n_rows, count(copies) AS n_keys,
       count(*) FILTER (copies > 1) AS n_repeated_keys, count(*) FILTER (variants > 1) AS n_conflicting_keys,
       coalesce(max(copies), 0) AS max_copies, n_repeated_keys > 0 AS has_duplicates
FROM (VALUES ('rates'), ('listings'), ('profiles'), ('quotes')) AS datasets (dataset) LEFT JOIN keys USING (dataset)
GROUP BY dataset
