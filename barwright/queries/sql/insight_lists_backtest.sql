WITH sessions AS (
    SELECT date, lag(date) OVER (ORDER BY date) AS previous, lead(date) OVER (ORDER BY date) AS next
    FROM trading_calendar
    WHERE is_open AND date BETWEEN (SELECT min(date) FROM bars) AND (SELECT max(date) FROM bars)
),
outcomes AS (
    SELECT a.ticker, a.date,
           if(a.adj_close > 0 AND b.adj_close > 0, b.adj_close / a.adj_close - 1, 0) AS outcome
    FROM (SELECT * FROM bars JOIN sessions USING (date) WHERE next IS NOT NULL) a
    ASOF JOIN bars b ON a.ticker = b.ticker AND a.next >= b.date
),
holdings AS (
    SELECT date, 'consistent' AS insight, ticker FROM shown
    WHERE volatility_pct < 2.5 AND daily_return_pct > 0
    QUALIFY row_number() OVER (
        PARTITION BY date ORDER BY daily_return_pct DESC, volatility_pct, ticker) <= 15
    UNION ALL
    SELECT date, 'overbought', ticker FROM shown WHERE rsi > 70
    QUALIFY row_number() OVER (PARTITION BY date ORDER BY rsi DESC, ticker) <= 15
    UNION ALL
    SELECT date, 'oversold', ticker FROM shown WHERE rsi < 30
    QUALIFY row_number() OVER (PARTITION BY date ORDER BY rsi, ticker) <= 15
),
lists AS (
    SELECT h.insight, h.date, count(*) AS members, count(*) - count(p.ticker) AS entered,
           avg(outcome) AS list_return
    FROM holdings h
    JOIN outcomes o ON o.ticker = h.ticker AND o.date = h.date
    JOIN sessions s ON s.date = h.date
    LEFT JOIN holdings p ON p.insight = h.insight AND p.ticker = h.ticker AND p.date = s.previous
    GROUP BY ALL
),
days AS (
    SELECT insight, date, coalesce(members, 0) AS members, coalesce(entered, 0) AS entered,
           coalesce(list_return, 0) AS list_return, coalesce(market, 0) AS market_return
    FROM (SELECT unnest(['consistent', 'overbought', 'oversold']) AS insight, date
          FROM sessions WHERE next IS NOT NULL)
    LEFT JOIN lists USING (insight, date)
    LEFT JOIN (SELECT date, avg(outcome) AS market FROM outcomes GROUP BY date) USING (date)
)
SELECT *, 100 * product(1 + list_return) OVER history AS list_level,
       100 * product(1 + market_return) OVER history AS market_level
FROM days
WINDOW history AS (PARTITION BY insight ORDER BY date)
