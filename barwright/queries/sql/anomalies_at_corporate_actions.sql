SELECT g.ticker, date, daily_return, z_score, anomaly_flag,
       CASE WHEN bool_or(kind = 'split') THEN 'split'
            WHEN bool_or(kind = 'dividend') THEN 'dividend' ELSE 'none' END AS cause
FROM (SELECT *, lag(date) OVER (PARTITION BY ticker ORDER BY date) AS previous_date FROM gold) g
LEFT JOIN actions ON actions.ticker = g.ticker AND ex_date > previous_date AND ex_date <= date
WHERE anomaly_flag <> 'NORMAL'
GROUP BY ALL
