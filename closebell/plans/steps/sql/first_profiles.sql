-- uses: stage_profiles
SELECT * EXCLUDE (country) FROM stage_profiles QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY src_seq) = 1
