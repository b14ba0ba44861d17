-- uses: first_prices
SELECT min(date) - 1 AS covered_from, max(date) AS covered_to
FROM first_prices
WHERE ticker = 'CDI' AND daily_variation IS NOT NULL
