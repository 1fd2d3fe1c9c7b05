SELECT ticker, date, close,
       avg(close) OVER (history ROWS 5 PRECEDING) AS sma_5,
       avg(close) OVER (history ROWS 50 PRECEDING) AS sma_50,
       avg(close) OVER (history ROWS 200 PRECEDING) AS sma_200
FROM bars
WINDOW history AS (PARTITION BY ticker ORDER BY date)
