-- Along a run of equal closes, a bar's number in the history and among those closes rise in step.
WITH numbered AS (
    SELECT *,
           row_number() OVER (PARTITION BY ticker ORDER BY date)
               - row_number() OVER (PARTITION BY ticker, close ORDER BY date) AS run
    FROM bars
)
SELECT ticker, min(date) AS run_start, max(date) AS run_end, count(*) AS bar_count, close,
       sum(volume)::BIGINT AS volume
FROM numbered
GROUP BY ticker, close, run
HAVING count(*) >= 3
