-- uses: downloaded_closes, daily_quotes
WITH compared AS (
    SELECT ticker, date, CASE WHEN isfinite(q.close) THEN abs(f.close - q.close) END AS difference
    FROM downloaded_closes f LEFT JOIN daily_quotes q USING (ticker, date)
)
SELECT ticker, count(*) AS n_file_days, count(*) - count(difference) AS n_unstored,
       count(*) FILTER (difference <= 0.005) AS n_matched, count(*) FILTER (difference > 0.005) AS n_mismatched,
       max(difference) FILTER (difference > 0.005) AS max_difference,
       min(date) FILTER (difference > 0.005) AS first_mismatch
FROM compared
GROUP BY ticker
