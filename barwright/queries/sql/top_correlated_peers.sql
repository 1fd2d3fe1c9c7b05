SELECT ticker,
       (row_number() OVER (PARTITION BY ticker ORDER BY round(correlation, 6) DESC, peer))::INT
           AS position,
       peer, common_days, correlation
FROM peers
QUALIFY position <= 5
