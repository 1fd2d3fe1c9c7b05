SELECT sector, avg(volatility_20) AS avg_volatility
FROM gold
GROUP BY sector
ORDER BY avg_volatility DESC NULLS LAST, sector NULLS LAST
LIMIT 5000
