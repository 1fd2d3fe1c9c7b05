SELECT (row_number() OVER (ORDER BY daily_return_pct DESC, volatility_pct, ticker))::INT
           AS position,
       ticker, sector, volatility_pct, daily_return_pct
FROM shown
WHERE date = (SELECT max(date) FROM bars) AND volatility_pct < 2.5 AND daily_return_pct > 0
QUALIFY position <= 15
