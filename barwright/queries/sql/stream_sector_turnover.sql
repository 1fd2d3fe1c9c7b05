SELECT time_bucket(INTERVAL 5 MINUTES, traded_at) - to_minutes(back) AS window_start, sector,
       count(*) AS tick_count, sum(volume)::BIGINT AS volume, sum(price * volume) AS turnover
FROM (SELECT *, unnest([0, 5, 10]) AS back FROM ticks) LEFT JOIN sector_map USING (ticker)
GROUP BY 1, 2
