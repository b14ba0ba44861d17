SELECT DISTINCT ticker, date, amount FROM dividends_raw WHERE ticker IS NOT NULL AND date IS NOT NULL AND amount > 0
