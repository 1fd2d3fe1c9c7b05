SELECT (row_number() OVER (ORDER BY count(*) DESC, anomaly_flag))::INT AS position,
       anomaly_flag, count(*) AS records
FROM gold
GROUP BY anomaly_flag
