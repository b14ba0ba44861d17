-- uses: stage_profiles
SELECT * FROM stage_profiles
