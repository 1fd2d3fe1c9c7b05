WITH series AS (
    SELECT ticker, date, open, high, low, close, adj_close, volume, sector
    FROM complete_rows LEFT JOIN sector_map USING (ticker)
    QUALIFY bar_id = min(bar_id) OVER (PARTITION BY ticker, date)
)
SELECT * FROM {indicators} WHERE date NOT BETWEEN '2024-07-01' AND '2024-09-30'
UNION ALL
SELECT * FROM gold WHERE date BETWEEN '2024-07-01' AND '2024-09-30'
