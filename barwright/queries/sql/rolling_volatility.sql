SELECT ticker, date, daily_return, volatility_20 FROM gold
