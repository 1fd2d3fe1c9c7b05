WITH resampled AS (
    SELECT ticker, period, date_trunc(period, date)::DATE AS period_start,
           arg_min(open, date) AS open, max(high) AS high, min(low) AS low,
           arg_max(close, date) AS close, arg_max(adj_close, date) AS adj_close,
           sum(volume)::BIGINT AS volume, count(*) AS bar_count
    FROM (SELECT *, unnest(['week', 'month']) AS period FROM bars)
    GROUP BY ALL
)
SELECT *, (close - lag(close) OVER history) / nullif(lag(close) OVER history, 0) AS period_return
FROM resampled
WINDOW history AS (PARTITION BY ticker, period ORDER BY period_start)
