SELECT ticker, date, close, prev_close, daily_return FROM gold
