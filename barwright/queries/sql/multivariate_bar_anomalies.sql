-- The distance is the sum of squared residuals as each feature is regressed on those before it.
WITH points AS (
    SELECT ticker, date, sector, daily_return AS x, daily_range AS y, price_change AS z
    FROM gold
    WHERE daily_return IS NOT NULL AND daily_range IS NOT NULL AND price_change IS NOT NULL
),
scaled AS (
    SELECT *,
           (x - avg(x) OVER own) / stddev_samp(x) OVER own AS a,
           (y - avg(y) OVER own) / stddev_samp(y) OVER own AS b,
           (z - avg(z) OVER own) / stddev_samp(z) OVER own AS c,
           corr(x, y) OVER own AS ab, corr(x, z) OVER own AS ac, corr(y, z) OVER own AS bc
    FROM points
    WINDOW own AS (PARTITION BY sector)
    QUALIFY count(*) OVER own >= 30 AND min(x) OVER own < max(x) OVER own
        AND min(y) OVER own < max(y) OVER own AND min(z) OVER own < max(z) OVER own
),
residuals AS (
    SELECT *, b - ab * a AS rest_b, 1 - ab * ab AS var_b, (bc - ab * ac) / var_b AS slope,
           c - ac * a - slope * rest_b AS rest_c, 1 - ac * ac - slope * slope * var_b AS var_c
    FROM scaled
)
SELECT ticker, date, sector, x AS daily_return, y AS daily_range, z AS price_change,
       a * a + rest_b * rest_b / var_b + rest_c * rest_c / var_c AS score
FROM residuals
WHERE var_b > 0 AND var_b * var_c >= 1e-6 AND score > 16.27
