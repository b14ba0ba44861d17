-- uses: close_ratios
SELECT date, ticker, coalesce(ratio, 1) AS daily_factor, ratio IS NULL AS is_filled FROM close_ratios
