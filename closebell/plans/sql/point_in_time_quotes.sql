-- uses: stage_listings
WITH arrivals AS (
    SELECT ticker, date, fetched_at AS known_from, [0, -src_seq] AS standing, true AS is_known, close, volume
    FROM quotes_raw
    UNION ALL
    SELECT ticker, date, received_at, [1, revision_id], change_type = 'upsert', close, volume
    FROM quote_revisions
    WHERE change_type IN ('upsert', 'delete')
), states AS (
    SELECT DISTINCT ticker, date, known_from,
           arg_max({'is_known': is_known, 'close': if(isnan(close), NULL, close), 'volume': volume}, standing)
               OVER (PARTITION BY ticker, date ORDER BY known_from) AS known
    FROM arrivals
    WHERE date >= DATE '2022-01-03' AND ticker IN (SELECT ticker FROM stage_listings)
), changes AS (
    FROM states QUALIFY known IS DISTINCT FROM lag(known) OVER (PARTITION BY ticker, date ORDER BY known_from)
)
SELECT ticker, date, count(*) FILTER (known.is_known) OVER in_time AS version_no, known.close, known.volume,
       known_from, lead(known_from) OVER in_time AS known_to
FROM changes
WINDOW in_time AS (PARTITION BY ticker, date ORDER BY known_from)
QUALIFY known.is_known
