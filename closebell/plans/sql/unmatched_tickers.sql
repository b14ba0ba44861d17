-- uses: stage_listings
WITH listed AS (
    SELECT DISTINCT ticker, regexp_replace(upper(trim(ticker, ' ')), '( *\.SA)+$', '') AS symbol FROM stage_listings
), unmatched AS (
    SELECT ticker, count(*) AS n_rows, min(date) AS first_date, max(date) AS last_date
    FROM quotes_raw ANTI JOIN listed USING (ticker)
    WHERE ticker IS NOT NULL AND date >= DATE '2022-01-03'
    GROUP BY ticker
)
SELECT u.ticker, n_rows, first_date, last_date, CASE WHEN count(l.ticker) = 1 THEN min(l.ticker) END AS likely_ticker
FROM unmatched u LEFT JOIN listed l ON symbol = regexp_replace(upper(trim(u.ticker, ' ')), '( *\.SA)+$', '')
GROUP BY ALL
