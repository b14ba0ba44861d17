-- uses: stage_quotes, stage_rates
SELECT 'quotes' AS dataset, src_seq, date, ticker, close, volume::DOUBLE AS volume, NULL::DOUBLE AS daily_variation
FROM stage_quotes
UNION ALL
SELECT 'rates', src_seq, date, ticker, NULL, NULL, daily_variation FROM stage_rates
