-- uses: usable_closes, build_registry
WITH windowed AS (
    SELECT sector, close, volume, date_trunc('week', date)::DATE - unnest([0, 7, 14, 21]) AS window_start
    FROM usable_closes JOIN build_registry USING (ticker)
    WHERE volume > 0
)
SELECT sector, window_start, count(*) AS n_quotes, sum(volume)::BIGINT AS total_volume,
       sum(close * volume) AS traded_value
FROM windowed
GROUP BY sector, window_start
