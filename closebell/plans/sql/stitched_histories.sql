-- uses: usable_closes, instrument_lineage
WITH members AS (
    SELECT *, max(date) OVER (PARTITION BY ticker) AS last_date
    FROM usable_closes JOIN instrument_lineage USING (ticker)
    WHERE family_size > 1
), chosen AS (
    SELECT family, date, ticker, close
    FROM members
    QUALIFY row_number() OVER (PARTITION BY family, date ORDER BY last_date DESC, ticker DESC) = 1
)
SELECT *, ticker <> lag(ticker, 1, ticker) OVER (PARTITION BY family ORDER BY date) AS is_handover FROM chosen
