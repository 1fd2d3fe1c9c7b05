WITH held AS (
    SELECT list_id, ticker, date, r
    FROM (SELECT DISTINCT list_id, unnest(tickers) AS ticker FROM watchlists)
    JOIN total_returns USING (ticker)
),
days AS (SELECT list_id, avg(r) AS r FROM held WHERE r IS NOT NULL GROUP BY list_id, date)
SELECT w.list_id, (SELECT count(DISTINCT ticker) FROM held WHERE list_id = w.list_id) AS members,
       count(r) AS return_days, product(1 + r) - 1 AS total_return,
       stddev_samp(r) AS volatility, min(r) AS worst_return
FROM watchlists w LEFT JOIN days ON days.list_id = w.list_id
GROUP BY w.list_id
