WITH averages AS (
    SELECT ticker, date, close, sma_20,
           avg(close) OVER (PARTITION BY ticker ORDER BY date ROWS 50 PRECEDING) AS sma_50
    FROM gold
)
SELECT ticker, date, CASE WHEN sma_20 > sma_50 THEN 'UP' ELSE 'DOWN' END AS direction,
       close, sma_20, sma_50
FROM averages
WHERE abs(sma_20 - sma_50) > 1e-12 * abs(sma_50)
QUALIFY (sma_20 > sma_50) <> lag(sma_20 > sma_50) OVER (PARTITION BY ticker ORDER BY date)
