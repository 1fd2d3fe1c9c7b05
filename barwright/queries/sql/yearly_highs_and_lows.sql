SELECT ticker, date, count(*) OVER last_year AS window_bars,
       max(high) OVER last_year AS prior_high, min(low) OVER last_year AS prior_low,
       coalesce(high > prior_high, false) AS is_new_high,
       coalesce(low < prior_low, false) AS is_new_low
FROM bars
WINDOW last_year AS (
    PARTITION BY ticker ORDER BY date
    RANGE BETWEEN INTERVAL 364 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING
)
