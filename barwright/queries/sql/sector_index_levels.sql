SELECT sector, date, count(*) AS members, avg(r) AS sector_return,
       100 * product(1 + avg(r)) OVER (PARTITION BY sector ORDER BY date) AS index_level
FROM total_returns
WHERE sector IS NOT NULL AND r IS NOT NULL
GROUP BY sector, date
