WITH returns AS (
    SELECT tick_id, ticker, traded_at, price,
           (price - lag(price) OVER feed) / lag(price) OVER feed AS tick_return
    FROM ticks
    WINDOW feed AS (PARTITION BY ticker ORDER BY traded_at, tick_id)
)
SELECT *,
       (tick_return - avg(tick_return) OVER recent) / stddev_samp(tick_return) OVER recent
           AS z_score,
       CASE WHEN z_score > 0 THEN 'SPIKE' ELSE 'CRASH' END AS anomaly_flag
FROM returns
WINDOW recent AS (PARTITION BY ticker ORDER BY traded_at, tick_id ROWS 20 PRECEDING)
QUALIFY min(tick_return) OVER recent < max(tick_return) OVER recent AND abs(z_score) > 2
