SELECT src_seq, requested_ticker, fetched_at, CASE WHEN json_valid(payload) THEN payload END AS answer
FROM profiles_raw
WHERE json_type(answer) = 'OBJECT'
