-- uses: stage_rates
SELECT * FROM stage_rates
