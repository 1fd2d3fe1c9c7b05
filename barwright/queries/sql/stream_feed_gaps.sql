SELECT ticker, traded_at AS gap_start,
       lead(traded_at) OVER (PARTITION BY ticker, date ORDER BY traded_at) AS gap_end,
       (epoch_us(gap_end) - epoch_us(gap_start)) / 1e6 AS gap_seconds
FROM ticks
QUALIFY gap_seconds > 600
