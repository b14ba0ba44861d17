-- uses: first_listings, answered_lookups
SELECT l.country, name, full_name, isin, currency, ticker,
       any_value(city ORDER BY fetched_at DESC, p.src_seq DESC) AS city,
       any_value(state ORDER BY fetched_at DESC, p.src_seq DESC) AS state,
       any_value(industry ORDER BY fetched_at DESC, p.src_seq DESC) AS industry,
       any_value(sector ORDER BY fetched_at DESC, p.src_seq DESC) AS sector,
       max(fetched_at) AS refreshed_at
FROM first_listings l LEFT JOIN answered_lookups p USING (ticker)
WHERE ticker IS NOT NULL
GROUP BY ALL
