SELECT count(*) AS rows, count(ticker) AS non_null_ticker_rows,
       round(avg(daily_return) * 100, 2) + 0.0 AS avg_daily_return_pct,
       round(stddev_samp(daily_return) * 100, 2) AS daily_return_std_pct,
       round(avg(volatility_20) * 100, 2) AS avg_volatility_pct,
       min(date) AS min_date, max(date) AS max_date
FROM gold
