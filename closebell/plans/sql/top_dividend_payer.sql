-- uses: valid_payments, stage_listings
WITH labelled AS (SELECT *, unnest([strftime(date, '%Y'), 'all']) AS period FROM valid_payments)
SELECT period, ticker, sum(amount)::DECIMAL(28, 6) AS total_amount, count(*) AS n_payments
FROM labelled
WHERE ticker IN (SELECT ticker FROM stage_listings)
GROUP BY period, ticker
QUALIFY rank() OVER (PARTITION BY period ORDER BY sum(amount) DESC) = 1
