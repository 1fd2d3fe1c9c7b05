WITH paired AS (
    SELECT own.ticker, own.r AS y, market.r AS x
    FROM total_returns own JOIN total_returns market USING (date)
    WHERE market.ticker = 'QORVANE.XQ' AND own.r IS NOT NULL AND market.r IS NOT NULL
)
SELECT ticker, count(x) AS common_days,
       CASE WHEN min(x) < max(x) THEN regr_slope(y, x) END AS beta,
       CASE WHEN min(x) < max(x) THEN regr_intercept(y, x) END AS alpha,
       CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(y, x) ^ 2 END AS r_squared
FROM (SELECT DISTINCT ticker FROM total_returns) LEFT JOIN paired USING (ticker)
GROUP BY ticker
