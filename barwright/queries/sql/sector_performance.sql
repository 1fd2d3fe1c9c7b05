SELECT (row_number() OVER (ORDER BY avg_return_pct DESC NULLS LAST, sector NULLS LAST))::INT
           AS position, *
FROM (
    SELECT sector, round(avg(daily_return) * 100, 2) + 0.0 AS avg_return_pct,
           round(avg(volatility_20) * 100, 2) AS avg_volatility_pct,
           round(avg(price_change) * 100, 2) + 0.0 AS avg_price_change_pct, count(*) AS records
    FROM gold
    GROUP BY sector
)
QUALIFY position <= 100
