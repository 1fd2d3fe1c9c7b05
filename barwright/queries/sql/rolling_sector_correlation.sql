WITH compared AS (
    SELECT own.ticker, date, sector, own.r, avg(other.r) AS peer_return
    FROM total_returns own JOIN total_returns other USING (sector, date)
    WHERE own.ticker <> other.ticker AND own.r IS NOT NULL AND other.r IS NOT NULL
    GROUP BY ALL
)
SELECT ticker, date, sector, peer_return,
       CASE WHEN count(*) OVER recent >= 20 AND stddev_samp(r) OVER recent >= 1e-6
             AND stddev_samp(peer_return) OVER recent >= 1e-6
            THEN corr(r, peer_return) OVER recent END AS correlation
FROM compared
WINDOW recent AS (PARTITION BY ticker ORDER BY date ROWS 60 PRECEDING)
