WITH series AS (SELECT * REPLACE (adj_close AS close) FROM bars)
SELECT ticker, date, adj_close, daily_return, sma_20, rsi, volatility_20, z_score, anomaly_flag
FROM {indicators}
