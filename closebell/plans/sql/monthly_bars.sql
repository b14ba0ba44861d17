-- uses: usable_closes
WITH bars AS (
    SELECT ticker, date, close, CASE WHEN volume > 0 THEN volume END AS shares,
           CASE WHEN open > 0 AND isfinite(open) THEN open ELSE close END AS open,
           CASE WHEN high > 0 AND isfinite(high) THEN high ELSE close END AS high,
           CASE WHEN low > 0 AND isfinite(low) THEN low ELSE close END AS low
    FROM quotes_raw
    WHERE src_seq IN (SELECT src_seq FROM usable_closes)
)
SELECT ticker, strftime(date, '%Y-%m') AS period, count(*) AS n_days, arg_min(open, date) AS open,
       max(high) AS high, min(low) AS low, arg_max(close, date) AS close,
       coalesce(sum(shares), 0)::BIGINT AS volume, sum(close * shares) / sum(shares) AS vwap
FROM bars
GROUP BY ticker, period
