WITH classified AS (
    SELECT g.ticker, date, daily_return,
           CASE WHEN change_id IS NULL THEN g.sector ELSE c.sector END AS sector
    FROM gold g LEFT JOIN sector_changes c ON c.ticker = g.ticker AND effective_date <= date
    QUALIFY row_number() OVER (
        PARTITION BY g.ticker, date ORDER BY effective_date DESC, change_id DESC) = 1
)
SELECT year(date)::INT AS year, sector, count(*) AS records, count(DISTINCT ticker) AS tickers,
       avg(daily_return) AS avg_daily_return
FROM classified
GROUP BY ALL
