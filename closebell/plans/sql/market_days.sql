-- uses: usable_closes, stage_rates
SELECT date FROM usable_closes INTERSECT SELECT date FROM stage_rates
