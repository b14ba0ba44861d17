-- uses: month_ends, valid_payments
SELECT m.ticker, m.date, close, count(amount) AS n_payments,
       coalesce(sum(amount), 0)::DECIMAL(28, 6) AS trailing_amount, 100 * trailing_amount::DOUBLE / close AS yield_pct
FROM month_ends m LEFT JOIN valid_payments p ON p.ticker = m.ticker AND p.date BETWEEN m.date - 364 AND m.date
GROUP BY m.ticker, m.date, close
