-- uses: usable_closes
SELECT ticker, date, close, strftime(date, '%Y-%m') AS period, year(date) * 12 + month(date) AS month_number
FROM usable_closes
QUALIFY row_number() OVER (PARTITION BY ticker, period ORDER BY date DESC) = 1
