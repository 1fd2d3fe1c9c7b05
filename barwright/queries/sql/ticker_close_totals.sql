SELECT ticker, sum(close) AS sum_close, sector
FROM daily_bars LEFT JOIN sector_map USING (ticker)
WHERE ticker IS NOT NULL AND close IS NOT NULL
GROUP BY ALL
