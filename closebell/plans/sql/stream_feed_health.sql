WITH arrivals AS (SELECT *, fetched_at::DATE AS arrival_date, fetched_at::DATE - date AS lag_days FROM quotes_raw)
SELECT arrival_date, count(*) AS n_rows, count(*) FILTER (date IS NULL OR ticker IS NULL) AS n_missing_key,
       count(*) FILTER (close IS NULL OR isnan(close)) AS n_missing_close,
       count(*) FILTER (lag_days >= 1) AS n_late, count(*) FILTER (lag_days > 7) AS n_very_late,
       max(lag_days) AS max_lag_days, max(date) AS newest_date
FROM arrivals
GROUP BY arrival_date
