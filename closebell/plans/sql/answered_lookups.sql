-- uses: payload_objects, payload_entries, stage_listings
SELECT o.src_seq, o.requested_ticker, o.fetched_at,
       max(text) FILTER (key = 'city') AS city,
       max(text) FILTER (key = 'state') AS state,
       max(text) FILTER (key = 'country') AS country,
       max(text) FILTER (key = 'industry') AS industry,
       max(text) FILTER (key = 'sector') AS sector,
       max(text) FILTER (key = 'symbol') AS ticker
FROM payload_objects o
LEFT JOIN payload_entries e ON e.src_seq = o.src_seq AND text NOT IN ('', 'NA', 'N/A', 'null', 'NaN')
WHERE o.requested_ticker IN (SELECT ticker FROM stage_listings)
GROUP BY ALL
