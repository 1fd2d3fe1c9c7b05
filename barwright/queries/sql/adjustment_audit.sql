WITH steps AS (
    SELECT ticker, date, lag(date) OVER history AS previous_date,
           (adj_close / close) / lag(adj_close / close) OVER history - 1 AS adjustment
    FROM bars
    WHERE close > 0 AND adj_close > 0
    WINDOW history AS (PARTITION BY ticker ORDER BY date)
)
SELECT steps.ticker, date, adjustment,
       CASE WHEN bool_or(kind = 'split') THEN 'split'
            WHEN bool_or(kind = 'dividend') THEN 'dividend' ELSE 'none' END AS cause
FROM steps
LEFT JOIN actions ON actions.ticker = steps.ticker AND ex_date > previous_date AND ex_date <= date
WHERE abs(adjustment) > 0.001
GROUP BY ALL
