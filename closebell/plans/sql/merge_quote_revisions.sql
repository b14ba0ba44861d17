-- uses: daily_quotes, stage_listings
WITH candidates AS (
    SELECT ticker, date, close, volume, NULL::BIGINT AS revision_id, 'upsert' AS change_type FROM daily_quotes
    UNION ALL
    SELECT ticker, date, if(isnan(close), NULL, close), volume, revision_id, change_type
    FROM quote_revisions
    WHERE change_type IN ('upsert', 'delete') AND date >= DATE '2022-01-03'
      AND ticker IN (SELECT ticker FROM stage_listings)
)
SELECT ticker, date, close, volume, revision_id
FROM candidates
QUALIFY row_number() OVER (PARTITION BY ticker, date ORDER BY revision_id DESC NULLS LAST) = 1
    AND change_type = 'upsert'
