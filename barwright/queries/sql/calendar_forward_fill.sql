WITH grid AS (
    SELECT ticker, date
    FROM (SELECT ticker, min(date) AS first_day, max(date) AS last_day FROM bars GROUP BY ALL)
    JOIN trading_calendar ON is_open AND date BETWEEN first_day AND last_day
)
SELECT grid.ticker, grid.date, bars.date AS source_date, close, adj_close,
       CASE WHEN bars.date < grid.date THEN 0 ELSE volume END AS volume,
       bars.date < grid.date AS is_filled
FROM grid ASOF JOIN bars ON grid.ticker = bars.ticker AND grid.date >= bars.date
