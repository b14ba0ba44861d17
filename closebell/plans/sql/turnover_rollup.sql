-- uses: usable_closes, build_registry
WITH totals AS (
    SELECT strftime(date, '%Y-%m') AS period,
           CASE grouping(sector, industry) WHEN 0 THEN 'industry' WHEN 1 THEN 'sector' ELSE 'market' END AS grain,
           sector, industry, count(DISTINCT ticker) AS n_tickers, sum(close * volume) AS traded_value
    FROM usable_closes JOIN build_registry USING (ticker)
    WHERE volume > 0
    GROUP BY period, ROLLUP (sector, industry)
)
SELECT t.*, t.traded_value / m.traded_value AS market_share
FROM totals t JOIN totals m ON m.period = t.period AND m.grain = 'market'
