-- uses: period_returns
WITH cells AS (SELECT ticker, left(period, 4)::BIGINT AS year, period[6:] AS month, return_pct FROM period_returns)
SELECT *
FROM cells PIVOT (max(return_pct) FOR month IN (
    '01' AS m01, '02' AS m02, '03' AS m03, '04' AS m04, '05' AS m05, '06' AS m06,
    '07' AS m07, '08' AS m08, '09' AS m09, '10' AS m10, '11' AS m11, '12' AS m12, '' AS year_pct
))
