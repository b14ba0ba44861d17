-- uses: step_factors, valid_splits
WITH steps AS (
    SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY date) AS step_no,
           100 * (factor - avg(factor) OVER (PARTITION BY date)) AS abnormal_pct
    FROM step_factors
), actions AS (
    SELECT 'dividend' AS kind, ticker, step_no FROM steps WHERE cash > 0
    UNION ALL
    SELECT 'split', ticker, step_no FROM steps s
    WHERE EXISTS (FROM valid_splits e WHERE e.ticker = s.ticker AND e.date > s.prev_date AND e.date <= s.date)
), means AS (
    SELECT kind, s.step_no - a.step_no AS day_offset, count(*) AS n_events, avg(abnormal_pct) AS mean_abnormal_pct
    FROM actions a JOIN steps s ON s.ticker = a.ticker AND abs(s.step_no - a.step_no) <= 10
    GROUP BY ALL
)
SELECT *, sum(mean_abnormal_pct) OVER (PARTITION BY kind ORDER BY day_offset) AS cumulative_pct FROM means
