-- uses: finite_returns
SELECT ticker, date, prev_close, close, daily_return, if(daily_return > 0, 'up', 'down') AS direction
FROM finite_returns
WHERE round(abs(daily_return), 8) > 0.1
