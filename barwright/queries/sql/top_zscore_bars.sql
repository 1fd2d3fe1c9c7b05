SELECT (row_number() OVER (ORDER BY round(z_score, 6) DESC, ticker, date))::INT AS position,
       z_score, date, ticker, sector, daily_return, anomaly_flag
FROM gold
WHERE z_score IS NOT NULL
QUALIFY position <= 20
