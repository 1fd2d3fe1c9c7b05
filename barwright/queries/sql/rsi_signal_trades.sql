-- Every oversold bar looks ahead to its exit; the first one with a given exit opens the position.
WITH buys AS (SELECT * FROM gold WHERE round(rsi, 2) < 30 AND close > 0),
sells AS (SELECT * FROM gold WHERE round(rsi, 2) > 70 AND close > 0)
SELECT b.ticker, b.date AS entry_date, b.close AS entry_close,
       s.date AS exit_date, s.close AS exit_close, (s.close - b.close) / b.close AS trade_return
FROM buys b ASOF LEFT JOIN sells s ON b.ticker = s.ticker AND b.date < s.date
QUALIFY b.date = min(b.date) OVER (PARTITION BY b.ticker, s.date)
