SELECT (row_number() OVER (ORDER BY avg_volatility_pct DESC NULLS LAST, ticker))::INT AS position, *
FROM (
    SELECT ticker, round(avg(volatility_20) * 100, 2) AS avg_volatility_pct,
           round(avg(daily_return) * 100, 2) + 0.0 AS avg_return_pct, count(*) AS observations
    FROM gold
    GROUP BY ticker
)
QUALIFY position <= 15
