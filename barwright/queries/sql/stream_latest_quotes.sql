SELECT ticker, sector, tick_id, traded_at, price, first_value(price) OVER so_far AS day_open,
       max(price) OVER so_far AS day_high, min(price) OVER so_far AS day_low,
       (sum(volume) OVER so_far)::BIGINT AS day_volume
FROM ticks LEFT JOIN sector_map USING (ticker)
WINDOW so_far AS (PARTITION BY ticker, date ORDER BY traded_at, tick_id)
QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY traded_at DESC, tick_id DESC) = 1
