SELECT tick_id, ticker, traded_at, price, (sum(volume) OVER so_far)::BIGINT AS day_volume,
       sum(price * volume) OVER so_far / day_volume AS vwap,
       max(price) OVER so_far AS day_high, min(price) OVER so_far AS day_low
FROM ticks
WINDOW so_far AS (PARTITION BY ticker, date ORDER BY traded_at, tick_id)
