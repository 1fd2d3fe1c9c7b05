SELECT ticker, date, count(*) AS tick_count,
       count(*) FILTER (delay > 600) AS late_ticks, count(*) FILTER (delay < 0) AS early_ticks,
       avg(delay) AS mean_delay_seconds, max(delay) AS max_delay_seconds
FROM (SELECT *, (epoch_us(received_at) - epoch_us(traded_at)) / 1e6 AS delay FROM ticks)
GROUP BY ticker, date
