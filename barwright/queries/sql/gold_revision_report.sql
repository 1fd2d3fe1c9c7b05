WITH series AS (SELECT * EXCLUDE (update_id) FROM updated_silver)
SELECT ticker, date,
       CASE WHEN a.anomaly_flag IS NULL THEN 'added'
            WHEN b.anomaly_flag IS NULL THEN 'removed'
            WHEN (a.open, a.high, a.low, a.close, a.adj_close, a.volume)
              <> (b.open, b.high, b.low, b.close, b.adj_close, b.volume) THEN 'restated'
            WHEN a.anomaly_flag <> b.anomaly_flag OR list_bool_or([
                coalesce(abs(pair[1] - pair[2]) > 1e-6 * greatest(1, abs(pair[1])),
                         (pair[1] IS NULL) <> (pair[2] IS NULL))
                FOR pair IN [[a.daily_return, b.daily_return], [a.sma_20, b.sma_20], [a.rsi, b.rsi],
                             [a.volatility_20, b.volatility_20], [a.z_score, b.z_score]]
            ]) THEN 'recomputed' END AS change,
       a.close AS old_close, b.close AS new_close, a.z_score AS old_z_score,
       b.z_score AS new_z_score, a.anomaly_flag AS old_flag, b.anomaly_flag AS new_flag
FROM gold a FULL JOIN {indicators} b USING (ticker, date)
WHERE change IS NOT NULL
