-- uses: stage_quotes
SELECT * FROM stage_quotes
