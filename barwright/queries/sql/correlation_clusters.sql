WITH RECURSIVE links AS MATERIALIZED (
    SELECT ticker, peer FROM peers WHERE round(correlation, 6) >= 0.7
),
reach AS (
    SELECT ticker, ticker AS reached FROM tickers
    UNION
    SELECT reach.ticker, peer FROM reach JOIN links ON links.ticker = reached
)
SELECT ticker, min(reached) AS cluster_id, count(*) AS cluster_size,
       (SELECT count(*) FROM links WHERE links.ticker = reach.ticker) AS link_count
FROM reach
GROUP BY ticker
