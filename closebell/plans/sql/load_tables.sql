-- uses: prices_with_factors
SELECT * FROM prices_with_factors WHERE close IS NOT NULL OR ticker = 'CDI'
