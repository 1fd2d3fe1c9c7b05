SELECT sector,
       (row_number() OVER (PARTITION BY sector ORDER BY round(abs(z_score), 2) DESC, ticker, date))
           ::INT AS position,
       ticker, date, daily_return, z_score, anomaly_flag
FROM gold
WHERE anomaly_flag <> 'NORMAL'
QUALIFY position <= 15
