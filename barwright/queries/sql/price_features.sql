SELECT ticker, date, daily_range, price_change FROM gold
