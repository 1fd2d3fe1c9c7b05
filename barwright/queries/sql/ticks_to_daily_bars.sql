SELECT ticker, date, first(price ORDER BY traded_at, tick_id) AS open,
       max(price) AS high, min(price) AS low, last(price ORDER BY traded_at, tick_id) AS close,
       sum(volume)::BIGINT AS volume, count(*) AS tick_count,
       sum(price * volume) / sum(volume) AS vwap
FROM ticks
GROUP BY ticker, date
