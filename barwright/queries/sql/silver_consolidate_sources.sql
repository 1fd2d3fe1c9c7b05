WITH quotes AS (
    SELECT download_id, make_timestamp(epoch_us(date)) AS instant,
           unnest(bars, recursive := true), generate_subscripts(bars, 1) AS place
    FROM download_frames
),
candidates AS (
    SELECT * REPLACE (try_cast(trunc(volume) AS BIGINT) AS volume), instant::DATE AS date,
           'download' AS source, download_id AS source_id, 3 AS priority
    FROM quotes
    UNION ALL BY NAME
    SELECT *, 'landed' AS source, bar_id AS source_id, 2 AS priority FROM daily_bars
    UNION ALL BY NAME
    SELECT *, 'file' AS source, file_id AS source_id, 1 AS priority, line_no AS place
    FROM {file_bars}
)
SELECT ticker, date, open, high, low, close, adj_close, volume, sector, source, source_id
FROM candidates LEFT JOIN sector_map USING (ticker)
WHERE ticker IS NOT NULL AND date IS NOT NULL AND volume IS NOT NULL
  AND NOT (isnan(open) OR isnan(high) OR isnan(low) OR isnan(close) OR isnan(adj_close))
QUALIFY row_number() OVER (
    PARTITION BY ticker, date ORDER BY priority DESC, source_id DESC, instant DESC, place DESC) = 1
