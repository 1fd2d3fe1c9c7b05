WITH changes AS (
    SELECT now.ticker, year(now.month_start)::INT AS year, month(now.month_start) AS month,
           now.price / prior.price - 1 AS change
    FROM month_prices now
    LEFT JOIN month_prices prior
      ON prior.ticker = now.ticker AND prior.month_start = now.month_start - INTERVAL 1 MONTH
)
SELECT *
FROM changes
PIVOT (max(change) FOR month IN (
    1 AS m01, 2 AS m02, 3 AS m03, 4 AS m04, 5 AS m05, 6 AS m06,
    7 AS m07, 8 AS m08, 9 AS m09, 10 AS m10, 11 AS m11, 12 AS m12
))
