-- uses: month_ends
SELECT m.ticker, m.period, m.close,
       100 * (m.close / arg_max(b.close, b.date) FILTER (b.month_number <= m.month_number - 1) - 1) AS return_1m_pct,
       100 * (m.close / arg_max(b.close, b.date) FILTER (b.month_number <= m.month_number - 3) - 1) AS return_3m_pct,
       100 * (m.close / arg_max(b.close, b.date) FILTER (b.month_number <= m.month_number - 6) - 1) AS return_6m_pct,
       100 * (m.close / arg_max(b.close, b.date) FILTER (b.month_number <= m.month_number - 12) - 1) AS return_12m_pct
FROM month_ends m JOIN month_ends b USING (ticker)
GROUP BY m.ticker, m.period, m.close
