-- uses: asset_periods
WITH months AS (
    SELECT *, left(period, 4)::INTEGER * 12 + right(period, 2)::INTEGER AS month_number
    FROM asset_periods
    WHERE length(period) = 7 AND return_pct IS NOT NULL AND isfinite(benchmark_pct)
), wins AS (
    SELECT *, month_number - row_number() OVER (PARTITION BY ticker ORDER BY period) AS streak
    FROM months
    WHERE beats_benchmark
), longest AS (
    SELECT ticker, count(*) AS length, min(period) AS streak_start
    FROM wins
    GROUP BY ticker, streak
    QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY count(*) DESC, min(period)) = 1
)
SELECT ticker, count(*) AS n_months, count(*) FILTER (beats_benchmark) AS n_wins,
       coalesce(length, 0) AS longest_streak, streak_start
FROM months LEFT JOIN longest USING (ticker)
GROUP BY ALL
