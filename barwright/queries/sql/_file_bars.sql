WITH files AS (
    SELECT file_id, ticker, regexp_split_to_array(body, '\r?\n') AS lines,
           string_split(replace(lower(regexp_replace(lines[1], '^\x{FEFF}', '')), ' ', '_'), ',')
               AS header,
           [name FOR name IN header
            IF name IN ('date', 'open', 'high', 'low', 'close', 'adj_close', 'volume')] AS known
    FROM price_files
    WHERE ticker IS NOT NULL AND body IS NOT NULL
),
numbered AS (
    SELECT file_id, ticker, header, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no
    FROM files
    WHERE list_has_all(header, ['date', 'close']) AND list_unique(known) = len(known)
),
fields AS (
    SELECT file_id, line_no, ticker,
           [nullif(nullif(cell, ''), 'null') FOR cell IN string_split(line, ',')] AS cells,
           cells[list_position(header, 'date')] AS date_text,
           cells[list_position(header, 'volume')] AS volume_text,
           [cells[list_position(header, name)]
            FOR name IN ['open', 'high', 'low', 'close', 'adj_close']] AS prices
    FROM numbered
    WHERE line_no > 1 AND len(string_split(line, ',')) = len(header)
)
SELECT file_id, line_no::INT AS line_no, ticker, try_cast(date_text AS DATE) AS date,
       try_cast(prices[1] AS DOUBLE) AS open,
       try_cast(prices[2] AS DOUBLE) AS high,
       try_cast(prices[3] AS DOUBLE) AS low,
       try_cast(prices[4] AS DOUBLE) AS close,
       try_cast(prices[5] AS DOUBLE) AS adj_close,
       try_cast(volume_text AS BIGINT) AS volume
FROM fields
WHERE regexp_full_match(date_text, '\d{4}-\d{2}-\d{2}')
  AND try_cast(date_text AS DATE) >= DATE '0001-01-01'
  AND len([price FOR price IN prices IF NOT regexp_full_match(price, '-?\d+(\.\d+)?')]) = 0
  AND coalesce(regexp_full_match(volume_text, '-?\d{1,18}'), true)
