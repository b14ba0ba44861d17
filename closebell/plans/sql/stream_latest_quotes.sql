WITH live AS (
    SELECT *
    FROM quote_revisions
    WHERE change_type IN ('upsert', 'delete') AND date IS NOT NULL AND ticker IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY ticker, date ORDER BY revision_id DESC) = 1 AND change_type = 'upsert'
)
SELECT ticker, date, if(isnan(close), NULL, close) AS close, volume, revision_id, count(*) OVER days AS n_live_days
FROM live
WINDOW days AS (PARTITION BY ticker)
QUALIFY date = max(date) OVER days
