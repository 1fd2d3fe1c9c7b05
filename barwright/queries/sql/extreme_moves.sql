SELECT (row_number() OVER (ORDER BY z_score DESC, ticker, date))::INT AS position,
       date, ticker, sector, daily_return_pct, z_score, anomaly_flag
FROM shown
WHERE anomaly_flag <> 'NORMAL'
QUALIFY position <= 75
