SELECT ticker, sector, count(*) AS bars,
       count(*) FILTER (z_score > 2) AS spikes, count(*) FILTER (z_score < -2) AS crashes,
       avg(volatility_20) AS avg_volatility
FROM gold
GROUP BY ticker, sector
ORDER BY spikes + crashes DESC, ticker
LIMIT 5000
