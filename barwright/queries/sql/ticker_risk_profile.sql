WITH figures AS (
    SELECT ticker, sector, count(*) AS return_count, avg(r) * 252 AS annual_return,
           CASE WHEN min(r) < max(r) THEN stddev_samp(r) * sqrt(252) WHEN count(*) > 1 THEN 0 END
               AS annual_volatility,
           list(r ORDER BY r)[:ceil(count(*) / 20)::INT] AS worst
    FROM total_returns
    WHERE r IS NOT NULL
    GROUP BY ticker, sector
)
SELECT * EXCLUDE (worst), annual_return / nullif(annual_volatility, 0) AS sharpe_ratio,
       0 - worst[-1] AS value_at_risk, 0 - list_avg(worst) AS expected_shortfall
FROM figures
