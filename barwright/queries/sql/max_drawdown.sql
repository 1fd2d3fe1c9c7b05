WITH falls AS (
    SELECT ticker, date, adj_close, max(adj_close) OVER (PARTITION BY ticker ORDER BY date) AS peak,
           1 - adj_close / peak AS drawdown
    FROM total_returns
),
troughs AS (
    SELECT ticker, drawdown, peak, CASE WHEN drawdown > 0 THEN date END AS trough_date
    FROM falls
    QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY drawdown DESC, date) = 1
)
SELECT ticker, t.drawdown AS max_drawdown,
       max(date) FILTER (date < trough_date AND adj_close = t.peak) AS peak_date,
       trough_date,
       min(date) FILTER (date > trough_date AND adj_close >= t.peak) AS recovery_date,
       arg_max(f.drawdown, date) AS current_drawdown
FROM troughs t JOIN falls f USING (ticker)
GROUP BY ticker, t.drawdown, trough_date
