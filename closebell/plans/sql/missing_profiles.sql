-- uses: first_listings, answered_lookups
SELECT l.ticker, count(r.src_seq) AS n_lookups,
       CASE WHEN n_lookups = 0 THEN 'not_requested'
            WHEN count(a.ticker) > 0 THEN 'other_symbol'
            ELSE 'failed' END AS reason
FROM first_listings l
LEFT JOIN profiles_raw r ON r.requested_ticker = l.ticker
LEFT JOIN answered_lookups a ON a.src_seq = r.src_seq
WHERE l.ticker IS NOT NULL AND NOT EXISTS (SELECT 1 FROM answered_lookups p WHERE p.ticker = l.ticker)
GROUP BY l.ticker
