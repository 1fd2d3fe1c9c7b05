SELECT (row_number() OVER (ORDER BY rsi DESC, ticker))::INT AS position,
       ticker, sector, rsi, daily_return_pct
FROM shown
WHERE date = (SELECT max(date) FROM bars) AND rsi > 70
QUALIFY position <= 15
