WITH members AS MATERIALIZED (
    SELECT *
    FROM (SELECT DISTINCT list_id, unnest(tickers) AS ticker FROM watchlists)
    SEMI JOIN bars USING (ticker)
)
SELECT list_id, pairs.*
FROM members a JOIN members b USING (list_id)
JOIN pairs ON ticker_a = a.ticker AND ticker_b = b.ticker
