-- uses: daily_quotes, answered_lookups
SELECT q.ticker, q.date, q.close, p.sector, p.industry, p.src_seq AS profile_seq
FROM daily_quotes q
LEFT JOIN answered_lookups p ON p.ticker = q.ticker AND p.sector IS NOT NULL AND p.fetched_at::DATE <= q.date
QUALIFY row_number() OVER (PARTITION BY q.ticker, q.date ORDER BY p.fetched_at DESC, p.src_seq DESC) = 1
