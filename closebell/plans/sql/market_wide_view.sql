-- uses: load_tables, build_registry
SELECT country, name, full_name, isin, currency, ticker, city, state, industry, sector,
       date, year, month, day, close, volume, daily_factor, month_accumulated_factor, year_accumulated_factor
FROM load_tables LEFT JOIN build_registry USING (ticker)
