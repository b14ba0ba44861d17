-- uses: daily_quotes
SELECT * FROM daily_quotes WHERE close > 0 AND isfinite(close)
