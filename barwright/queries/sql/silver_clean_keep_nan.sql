SELECT ticker, date, open, high, low, close, adj_close, volume, sector
FROM (SELECT * FROM daily_bars WHERE COLUMNS(*) IS NOT NULL) LEFT JOIN sector_map USING (ticker)
QUALIFY row_number() OVER (PARTITION BY ticker, date ORDER BY bar_id DESC) = 1
