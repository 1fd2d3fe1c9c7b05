WITH moves AS (
    SELECT ticker, date,
           close - lag(close) OVER (PARTITION BY ticker ORDER BY date) AS price_change,
           CASE WHEN price_change > 0 THEN price_change ELSE 0 END AS gain,
           CASE WHEN price_change < 0 THEN -price_change ELSE 0 END AS loss
    FROM bars
)
SELECT *, avg(gain) OVER recent AS avg_gain, avg(loss) OVER recent AS avg_loss,
       avg_gain / nullif(avg_loss, 0) AS rs, 100 - 100 / (1 + rs) AS rsi
FROM moves
WINDOW recent AS (PARTITION BY ticker ORDER BY date ROWS 9 PRECEDING)
