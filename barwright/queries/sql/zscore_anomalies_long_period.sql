WITH rolled AS (
    SELECT ticker, date, daily_return, avg(daily_return) OVER recent AS mean_return,
           CASE WHEN min(daily_return) OVER recent < max(daily_return) OVER recent
                THEN stddev_samp(daily_return) OVER recent
                WHEN count(daily_return) OVER recent > 1 THEN 0 END AS std_return
    FROM gold
    WINDOW recent AS (PARTITION BY ticker ORDER BY date ROWS 60 PRECEDING)
)
SELECT *, (daily_return - mean_return) / nullif(std_return, 0) AS z_score,
       CASE WHEN z_score > 2 THEN 'SPIKE' WHEN z_score < -2 THEN 'CRASH' ELSE 'NORMAL' END
           AS anomaly_flag
FROM rolled
