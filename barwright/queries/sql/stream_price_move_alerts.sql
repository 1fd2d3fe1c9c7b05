WITH moves AS (
    SELECT t.ticker, t.date, tick_id, traded_at, price, close AS prev_close,
           (price - close) / close AS move
    FROM ticks t ASOF JOIN bars ON t.ticker = bars.ticker AND t.date > bars.date
)
SELECT ticker, date, CASE WHEN move > 0 THEN 'UP' ELSE 'DOWN' END AS direction,
       tick_id, traded_at, price, prev_close, move
FROM moves
WHERE prev_close > 0 AND abs(round(move, 6)) >= 0.02
QUALIFY row_number() OVER (PARTITION BY ticker, date, move > 0 ORDER BY traded_at, tick_id) = 1
