WITH sessions AS (
    SELECT date, row_number() OVER (ORDER BY date) AS session_no FROM trading_calendar WHERE is_open
),
missing AS (
    SELECT span.ticker, s.date,
           session_no - row_number() OVER (PARTITION BY span.ticker ORDER BY s.date) AS run
    FROM (SELECT ticker, min(date) AS first_day, max(date) AS last_day FROM bars GROUP BY ALL) span
    JOIN sessions s ON s.date BETWEEN first_day AND last_day
    ANTI JOIN bars ON bars.ticker = span.ticker AND bars.date = s.date
)
SELECT ticker, min(date) AS gap_start, max(date) AS gap_end, count(*) AS missing_sessions
FROM missing
GROUP BY ticker, run
