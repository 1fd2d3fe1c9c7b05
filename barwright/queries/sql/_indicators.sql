-- The gold columns over a relation called series.
WITH lagged AS (
    SELECT *, lag(close) OVER (PARTITION BY ticker ORDER BY date) AS prev_close
    FROM series
),
moves AS (
    SELECT *,
           (close - prev_close) / nullif(prev_close, 0) AS daily_return,
           CASE WHEN close > prev_close THEN close - prev_close ELSE 0 END AS gain,
           CASE WHEN close < prev_close THEN prev_close - close ELSE 0 END AS loss
    FROM lagged
),
rolled AS (
    SELECT * EXCLUDE (gain, loss),
           avg(close) OVER month_window AS sma_20,
           (close - open) / nullif(open, 0) AS price_change,
           gain,
           loss,
           avg(gain) OVER rsi_window AS avg_gain,
           avg(loss) OVER rsi_window AS avg_loss,
           avg_gain / nullif(avg_loss, 0) AS rs,
           100 - 100 / (1 + rs) AS rsi,
           CASE WHEN min(daily_return) OVER month_window < max(daily_return) OVER month_window
                THEN stddev_samp(daily_return) OVER month_window
                WHEN count(daily_return) OVER month_window > 1 THEN 0 END AS volatility_20,
           (high - low) / nullif(close, 0) AS daily_range,
           avg(daily_return) OVER month_window AS mean_return
    FROM moves
    WINDOW month_window AS (PARTITION BY ticker ORDER BY date ROWS 20 PRECEDING),
           rsi_window AS (PARTITION BY ticker ORDER BY date ROWS 14 PRECEDING)
)
SELECT *,
       volatility_20 AS std_return,
       (daily_return - mean_return) / nullif(volatility_20, 0) AS z_score,
       CASE WHEN z_score > 2 THEN 'SPIKE' WHEN z_score < -2 THEN 'CRASH' ELSE 'NORMAL' END
           AS anomaly_flag
FROM rolled
