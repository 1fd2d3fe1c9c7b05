WITH entrants AS (
    SELECT m.month_start, m.ticker,
           m1.price / m4.price - 1 AS momentum, m.price / m1.price - 1 AS outcome
    FROM month_prices m
    JOIN month_prices m1
      ON m1.ticker = m.ticker AND m1.month_start = m.month_start - INTERVAL 1 MONTH
    JOIN month_prices m4
      ON m4.ticker = m.ticker AND m4.month_start = m.month_start - INTERVAL 4 MONTH
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY month_start ORDER BY momentum, ticker) AS place,
           count(*) OVER (PARTITION BY month_start) AS field
    FROM entrants
)
SELECT month_start, (5 * (place - 1) // field + 1)::INT AS quintile, count(*) AS members,
       avg(momentum) AS mean_momentum, avg(outcome) AS mean_outcome
FROM ranked
GROUP BY ALL
