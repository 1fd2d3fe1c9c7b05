SELECT scope, choice, (row_number() OVER (PARTITION BY scope ORDER BY choice))::INT AS position
FROM (
    SELECT 'ticker' AS scope, ticker AS choice FROM silver
    UNION
    SELECT 'sector', sector FROM silver
)
WHERE choice <> ''
