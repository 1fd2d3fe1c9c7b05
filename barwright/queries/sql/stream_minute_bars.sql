SELECT ticker, date_trunc('minute', traded_at) AS bar_start,
       first(price ORDER BY traded_at, tick_id) AS open, max(price) AS high, min(price) AS low,
       last(price ORDER BY traded_at, tick_id) AS close,
       sum(volume)::BIGINT AS volume, count(*) AS tick_count
FROM ticks
WHERE received_at <= traded_at + INTERVAL 10 MINUTES
GROUP BY 1, 2
