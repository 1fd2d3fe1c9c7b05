SELECT date, insight, place::INT AS position, ticker, value
FROM (
    SELECT date, 'consistent' AS insight, ticker, daily_return_pct AS value,
           row_number() OVER (
               PARTITION BY date ORDER BY daily_return_pct DESC, volatility_pct, ticker) AS place
    FROM shown WHERE volatility_pct < 2.5 AND daily_return_pct > 0
    UNION ALL
    SELECT date, 'overbought', ticker, rsi,
           row_number() OVER (PARTITION BY date ORDER BY rsi DESC, ticker)
    FROM shown WHERE rsi > 70
    UNION ALL
    SELECT date, 'oversold', ticker, rsi, row_number() OVER (PARTITION BY date ORDER BY rsi, ticker)
    FROM shown WHERE rsi < 30
)
WHERE place <= 15
