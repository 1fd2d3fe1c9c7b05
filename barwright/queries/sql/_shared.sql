-- Relations that the other files build on.
WITH RECURSIVE
complete_rows AS (
    SELECT DISTINCT *
    FROM daily_bars
    WHERE ticker IS NOT NULL AND date IS NOT NULL AND volume IS NOT NULL
      AND NOT (isnan(open) OR isnan(high) OR isnan(low) OR isnan(close) OR isnan(adj_close))
),
bars AS (
    SELECT *
    FROM complete_rows
    QUALIFY bar_id = max(bar_id) OVER (PARTITION BY ticker, date)
),
silver AS (
    SELECT ticker, date, open, high, low, close, adj_close, volume, sector
    FROM bars LEFT JOIN sector_map USING (ticker)
),
gold AS (
    WITH series AS (SELECT * FROM silver)
    SELECT * FROM {indicators}
),
shown AS (
    SELECT date, ticker, sector, anomaly_flag,
           round(daily_return * 100, 2) + 0.0 AS daily_return_pct,
           round(volatility_20 * 100, 2) AS volatility_pct,
           round(rsi, 2) AS rsi,
           round(z_score, 2) AS z_score
    FROM gold
),
total_returns AS (
    SELECT *, adj_close / lag(adj_close) OVER (PARTITION BY ticker ORDER BY date) - 1 AS r
    FROM silver
    WHERE adj_close > 0
),
month_prices AS (
    SELECT ticker, date_trunc('month', date)::DATE AS month_start, arg_max(adj_close, date) AS price
    FROM total_returns
    GROUP BY ALL
),
ticks AS (
    SELECT DISTINCT tick_id, ticker, price, volume,
           make_timestamp(epoch_us(traded_at)) AS traded_at,
           make_timestamp(epoch_us(received_at)) AS received_at,
           make_timestamp(epoch_us(traded_at))::DATE AS date
    FROM price_ticks
    WHERE ticker IS NOT NULL AND price > 0 AND NOT isnan(price) AND volume > 0
),
downloaded AS (
    SELECT download_id, make_timestamp(epoch_us(date)) AS date,
           unnest(bars, recursive := true), generate_subscripts(bars, 1) AS position
    FROM download_frames
    WHERE year(make_timestamp(epoch_us(date))) BETWEEN 2015 AND 2024
),
downloaded_gold AS (
    WITH series AS (
        SELECT ticker, d.date::DATE AS date, open, high, low, close, adj_close,
               trunc(volume)::BIGINT AS volume, sector
        FROM downloaded d LEFT JOIN sector_map USING (ticker)
        WHERE ticker IS NOT NULL
          AND NOT (isnan(open) OR isnan(high) OR isnan(low) OR isnan(close) OR isnan(adj_close)
                   OR isnan(volume))
        QUALIFY row_number() OVER (
            PARTITION BY ticker, d.date::DATE ORDER BY download_id DESC, d.date DESC, position DESC
        ) = 1
    )
    SELECT * FROM {indicators}
),
updated_silver AS (
    SELECT ticker, date, open, high, low, close, adj_close, volume, sector, update_id
    FROM (
        SELECT *, false AS withdrawn FROM bars
        UNION ALL BY NAME
        SELECT * FROM bar_updates
        WHERE ticker IS NOT NULL AND date IS NOT NULL
          AND (withdrawn OR volume IS NOT NULL AND NOT (
              isnan(open) OR isnan(high) OR isnan(low) OR isnan(close) OR isnan(adj_close)))
    ) LEFT JOIN sector_map USING (ticker)
    QUALIFY row_number() OVER (PARTITION BY ticker, date ORDER BY update_id DESC NULLS LAST) = 1
        AND NOT withdrawn
),
actions AS (
    SELECT *
    FROM corporate_actions
    WHERE ex_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY ticker, kind, ex_date ORDER BY action_id DESC) = 1
        AND amount > 0 AND NOT isnan(amount)
),
tickers AS (SELECT DISTINCT ticker FROM bars),
pairs AS (
    SELECT a.ticker AS ticker_a, b.ticker AS ticker_b,
           coalesce(common_days, 0) AS common_days, correlation
    FROM tickers a
    JOIN tickers b ON a.ticker < b.ticker
    LEFT JOIN (
        SELECT x.ticker AS one, y.ticker AS other, count(*) AS common_days,
               CASE WHEN min(x.daily_return) < max(x.daily_return)
                     AND min(y.daily_return) < max(y.daily_return)
                    THEN corr(x.daily_return, y.daily_return) END AS correlation
        FROM gold x JOIN gold y ON x.date = y.date AND x.ticker < y.ticker
        WHERE x.daily_return IS NOT NULL AND y.daily_return IS NOT NULL
        GROUP BY ALL
    ) ON one = a.ticker AND other = b.ticker
),
peers AS (
    SELECT unnest([ticker_a, ticker_b]) AS ticker, unnest([ticker_b, ticker_a]) AS peer,
           common_days, correlation
    FROM pairs
    WHERE common_days >= 60 AND correlation IS NOT NULL
)
