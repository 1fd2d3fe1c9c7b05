SELECT *, (sum(advancers - decliners) OVER (ORDER BY date))::BIGINT AS advance_decline_line
FROM (
    SELECT date, count(*) AS tickers,
           count(*) FILTER (daily_return > 0) AS advancers,
           count(*) FILTER (daily_return < 0) AS decliners,
           count(*) FILTER (z_score > 2) AS spikes,
           count(*) FILTER (z_score < -2) AS crashes
    FROM gold
    GROUP BY date
)
