SELECT sector, avg_daily_return, records, (sum(records) OVER ())::BIGINT AS total_records,
       CASE WHEN from_best <= 5 THEN from_best::INT END AS best_rank,
       CASE WHEN from_worst <= 5 THEN from_worst::INT END AS worst_rank
FROM (
    SELECT sector, avg(daily_return) AS avg_daily_return, count(*) AS records,
           row_number() OVER (ORDER BY avg(daily_return) DESC, sector) AS from_best,
           row_number() OVER (ORDER BY avg(daily_return), sector) AS from_worst
    FROM gold
    WHERE sector IS NOT NULL AND daily_return IS NOT NULL
    GROUP BY sector
)
