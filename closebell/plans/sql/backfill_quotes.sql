-- uses: daily_quotes, downloaded_closes
WITH paired AS (
    SELECT ticker, date, q.close, q.volume, f.close AS file_close, f.volume AS file_volume,
           CASE WHEN q.src_seq IS NULL THEN 'inserted'
                WHEN q.close IS NULL AND f.close IS NOT NULL THEN 'repaired'
                ELSE 'stored' END AS origin
    FROM daily_quotes q FULL JOIN downloaded_closes f USING (ticker, date)
)
SELECT ticker, date, if(origin = 'stored', close, file_close) AS close,
       if(origin = 'stored', volume, file_volume) AS volume, origin
FROM paired
