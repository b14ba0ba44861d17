-- uses: daily_quotes, valid_splits
SELECT q.ticker, q.date, coalesce(product(ratio), 1) AS split_factor,
       close / split_factor AS adjusted_close, volume * split_factor AS adjusted_volume
FROM daily_quotes q LEFT JOIN valid_splits s ON s.ticker = q.ticker AND s.date > q.date
GROUP BY q.ticker, q.date, close, volume
