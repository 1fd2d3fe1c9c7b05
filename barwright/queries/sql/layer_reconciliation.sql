WITH raw AS (
    SELECT ticker, count(*) AS all_rows, count(DISTINCT bar_id) AS distinct_rows
    FROM daily_bars
    GROUP BY ALL
),
days AS (
    SELECT ticker, date, count(*) AS versions, count(DISTINCT close) AS closes
    FROM complete_rows
    GROUP BY ALL
)
SELECT ticker, all_rows AS bronze_rows, all_rows - distinct_rows AS repeated_rows,
       (distinct_rows - coalesce(sum(versions), 0))::BIGINT AS incomplete_rows,
       coalesce(sum(versions - 1), 0)::BIGINT AS superseded_rows,
       count(date) AS silver_rows, count(*) FILTER (closes > 1) AS restated_days,
       min(date) AS first_date, max(date) AS last_date
FROM raw LEFT JOIN days USING (ticker)
GROUP BY ticker, all_rows, distinct_rows
