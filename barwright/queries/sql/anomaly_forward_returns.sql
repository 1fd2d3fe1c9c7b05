WITH outcomes AS (
    SELECT anomaly_flag, horizon,
           (lead(close, horizon) OVER (PARTITION BY ticker, horizon ORDER BY date) - close)
               / nullif(close, 0) AS r
    FROM (SELECT *, unnest([1, 5, 20]) AS horizon FROM gold)
)
SELECT anomaly_flag, horizon, count(*) AS event_count, avg(r) AS mean_return,
       median(r) AS median_return, avg((r > 0)::INT) AS share_up
FROM outcomes
WHERE r IS NOT NULL
GROUP BY ALL
