SELECT (row_number() OVER (ORDER BY avg(daily_return) DESC, ticker))::INT AS position,
       ticker, avg(daily_return) AS avg_daily_return, count(*) AS records
FROM gold
WHERE daily_return IS NOT NULL
GROUP BY ticker
QUALIFY position <= 20
