SELECT ticker, date, sector, close, daily_return, sma_20, rsi, volatility_20, z_score, anomaly_flag
FROM gold
