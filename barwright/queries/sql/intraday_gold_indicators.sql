WITH series AS (
    SELECT ticker, time_bucket(INTERVAL 5 MINUTES, traded_at) AS date,
           first(price ORDER BY traded_at, tick_id) AS open, max(price) AS high, min(price) AS low,
           last(price ORDER BY traded_at, tick_id) AS close,
           sum(volume)::BIGINT AS volume, count(*) AS tick_count
    FROM ticks
    GROUP BY 1, 2
)
SELECT ticker, date AS bar_start, open, high, low, close, volume, tick_count,
       daily_return AS bar_return, sma_20, rsi, volatility_20, daily_range, price_change,
       z_score, anomaly_flag
FROM {indicators}
