-- uses: valid_splits, usable_closes
WITH steps AS (
    SELECT ticker, date AS ends, lag(date) OVER w AS begins, lag(close) OVER w / close AS implied_ratio,
           ln(nullif(implied_ratio, 0)) AS observed
    FROM usable_closes
    WINDOW w AS (PARTITION BY ticker ORDER BY date)
), explained AS (
    SELECT *, (SELECT sum(ln(ratio)) FROM valid_splits s
               WHERE s.ticker = steps.ticker AND s.date > begins AND s.date <= ends) AS announced
    FROM steps
), weighed AS (
    SELECT *, abs(observed - announced) AS if_right, abs(observed + announced) AS if_inverted,
           list_sort([if_right, if_inverted, abs(observed)]) AS misses,
           median(abs(observed) / sqrt(ends - begins)) FILTER (announced IS NULL) OVER (PARTITION BY ticker) AS typical,
           greatest(1.4826 * typical, 0.005) * sqrt(ends - begins) AS noise
    FROM explained
)
SELECT s.ticker, s.date, ratio, implied_ratio,
       CASE WHEN observed IS NULL THEN 'unquoted'
            WHEN misses[1] > greatest(0.1, 4 * noise) THEN 'contradicted'
            WHEN (misses[2] ** 2 - misses[1] ** 2) / (2 * noise ** 2) < ln(10) THEN 'inconclusive'
            WHEN misses[1] = if_right THEN 'confirmed'
            WHEN misses[1] = if_inverted THEN 'inverted'
            ELSE 'contradicted' END AS verdict
FROM valid_splits s
LEFT JOIN weighed w ON w.ticker = s.ticker AND s.date > begins AND s.date <= ends
