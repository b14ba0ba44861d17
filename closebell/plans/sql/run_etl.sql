-- uses: load_tables, replace_registry_table
WITH published AS (
    SELECT ticker, count(*) AS n, min(date) AS first_date, max(date) AS last_date FROM load_tables GROUP BY ticker
), tickers AS (
    SELECT ticker, r.ticker IS NOT NULL AS in_registry, name, sector, coalesce(n, 0) AS n_prices, first_date, last_date
    FROM replace_registry_table r FULL JOIN published USING (ticker)
)
SELECT t.ticker, in_registry, name, sector, n_prices,
       (SELECT count(*) FROM build_prices b WHERE b.ticker = t.ticker) - n_prices AS n_quarantined,
       first_date, last_date, p.close AS last_close, p.year_accumulated_variation
FROM tickers t LEFT JOIN load_tables p ON p.ticker = t.ticker AND p.date = t.last_date
