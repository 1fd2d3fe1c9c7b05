SELECT ticker, date, split_factor, open / split_factor AS open, high / split_factor AS high,
       low / split_factor AS low, close / split_factor AS close, volume * split_factor AS volume
FROM (
    SELECT *, (
        SELECT coalesce(product(amount), 1)
        FROM actions
        WHERE kind = 'split' AND actions.ticker = bars.ticker AND ex_date > bars.date
    ) AS split_factor
    FROM bars
)
