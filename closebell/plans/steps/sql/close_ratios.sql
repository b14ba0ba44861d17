-- uses: previous_closes
WITH divided AS (SELECT *, if(prev_close = 0, close * 'inf'::DOUBLE, close / prev_close) AS q FROM previous_closes)
SELECT * EXCLUDE (q), if(isnan(q), NULL, q) AS ratio FROM divided
