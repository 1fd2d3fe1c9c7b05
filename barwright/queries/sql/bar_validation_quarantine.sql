WITH numbers AS (
    SELECT DISTINCT bar_id, ticker, date, volume,
           if(isnan(open), NULL, open) AS open, if(isnan(high), NULL, high) AS high,
           if(isnan(low), NULL, low) AS low, if(isnan(close), NULL, close) AS close,
           if(isnan(adj_close), NULL, adj_close) AS adj_close
    FROM daily_bars
),
checked AS (
    SELECT bar_id, ticker, date, concat_ws(',',
        CASE WHEN ticker IS NULL OR date IS NULL OR volume IS NULL
               OR open + high + low + close + adj_close IS NULL THEN 'missing_value' END,
        CASE WHEN ticker = '' OR regexp_matches(ticker, '[ a-z]') THEN 'bad_ticker' END,
        CASE WHEN open <= 0 OR high <= 0 OR low <= 0 OR close <= 0 OR adj_close <= 0
             THEN 'non_positive_price' END,
        CASE WHEN high < low OR high < open OR high < close OR low > open OR low > close
             THEN 'bad_range' END,
        CASE WHEN volume < 0 THEN 'negative_volume' END,
        CASE WHEN date IS NOT NULL AND is_open IS NOT TRUE THEN 'closed_day' END) AS reasons
    FROM numbers LEFT JOIN trading_calendar USING (date)
)
SELECT * FROM checked WHERE reasons <> ''
