"""Portfolio analytics: strategy backtesting, loss simulation and minimum-variance optimization."""
