-- uses: build_prices, refresh_prices
SELECT ticker, date::DATE AS date,
       CASE WHEN o.year IS NULL THEN 'added'
            WHEN n.year IS NULL THEN 'removed'
            WHEN o.close IS DISTINCT FROM n.close OR o.volume IS DISTINCT FROM n.volume THEN 'corrected'
            WHEN o.year_accumulated_variation IS NOT DISTINCT FROM n.year_accumulated_variation THEN NULL
            WHEN abs(o.year_accumulated_variation - n.year_accumulated_variation) <= 1e-6 THEN NULL
            ELSE 'knock_on' END AS change_kind,
       o.close AS old_close, n.close AS new_close,
       o.year_accumulated_variation AS old_year_pct, n.year_accumulated_variation AS new_year_pct
FROM build_prices o FULL JOIN refresh_prices n USING (ticker, date)
WHERE change_kind IS NOT NULL
