WITH chosen AS (SELECT * FROM gold WHERE sector = 'Lenders'),
latest AS (SELECT * FROM shown WHERE sector = 'Lenders' AND date = (SELECT max(date) FROM chosen)),
lines AS (
    SELECT 'top_volatile_tickers' AS report, ticker, NULL::DATE AS date,
           round(avg(volatility_20) * 100, 2) AS value, 10 AS row_limit,
           row_number() OVER (ORDER BY round(avg(volatility_20) * 100, 2) DESC NULLS LAST, ticker)
               AS place
    FROM chosen GROUP BY ticker
    UNION ALL
    SELECT 'sector_performance', NULL, NULL, round(avg(daily_return) * 100, 2) + 0.0, 100, 1
    FROM chosen GROUP BY sector
    UNION ALL
    SELECT 'extreme_moves', ticker, date, z_score, 50,
           row_number() OVER (ORDER BY z_score DESC, ticker, date)
    FROM shown WHERE sector = 'Lenders' AND anomaly_flag <> 'NORMAL'
    UNION ALL
    SELECT 'consistent_performers', ticker, NULL, daily_return_pct, 10,
           row_number() OVER (ORDER BY daily_return_pct DESC, volatility_pct, ticker)
    FROM latest WHERE volatility_pct < 2.5 AND daily_return_pct > 0
    UNION ALL
    SELECT 'overbought_tickers', ticker, NULL, rsi, 10,
           row_number() OVER (ORDER BY rsi DESC, ticker)
    FROM latest WHERE rsi > 70
    UNION ALL
    SELECT 'oversold_tickers', ticker, NULL, rsi, 10, row_number() OVER (ORDER BY rsi, ticker)
    FROM latest WHERE rsi < 30
)
SELECT report, place::INT AS position, ticker, date, value FROM lines WHERE place <= row_limit
