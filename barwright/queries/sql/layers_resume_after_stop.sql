SELECT b.year, bronze_rows, count(date) AS silver_rows, count(date) AS gold_rows,
       count(DISTINCT ticker) AS tickers, count(daily_return) AS return_rows,
       count(*) FILTER (anomaly_flag <> 'NORMAL') AS anomaly_rows
FROM (SELECT year(date)::INT AS year, count(*) AS bronze_rows FROM downloaded GROUP BY ALL) b
LEFT JOIN downloaded_gold ON year(date) = b.year
GROUP BY ALL
