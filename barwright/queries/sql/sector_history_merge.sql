WITH assignments AS (
    SELECT ticker, sector, NULL::DATE AS valid_from
    FROM (SELECT ticker FROM sector_map UNION SELECT ticker FROM sector_changes)
    LEFT JOIN sector_map USING (ticker)
    UNION ALL
    SELECT ticker, sector, effective_date
    FROM sector_changes
    WHERE effective_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY ticker, effective_date ORDER BY change_id DESC) = 1
),
openings AS (
    SELECT *
    FROM assignments
    WINDOW notices AS (PARTITION BY ticker ORDER BY valid_from NULLS FIRST)
    QUALIFY valid_from IS NULL OR sector IS DISTINCT FROM lag(sector) OVER notices
)
SELECT ticker, (row_number() OVER periods)::INT AS version, sector, valid_from,
       lead(valid_from) OVER periods AS valid_to, valid_to IS NULL AS is_current
FROM openings
WINDOW periods AS (PARTITION BY ticker ORDER BY valid_from NULLS FIRST)
