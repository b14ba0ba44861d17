-- uses: holding_steps
SELECT ticker, date, prev_date, cash, split_ratio * (close + cash) / prev_close AS factor FROM holding_steps
