WITH bands AS (
    SELECT ticker, date, close, sma_20,
           sma_20 - 2 * stddev_samp(close) OVER recent AS lower_band,
           sma_20 + 2 * stddev_samp(close) OVER recent AS upper_band
    FROM gold
    WINDOW recent AS (PARTITION BY ticker ORDER BY date ROWS 20 PRECEDING)
    QUALIFY count(*) OVER recent = 21 AND min(close) OVER recent < max(close) OVER recent
)
SELECT ticker, date, CASE WHEN close > upper_band THEN 'UPPER' ELSE 'LOWER' END AS side,
       close, sma_20, lower_band, upper_band
FROM bands
WHERE close > upper_band OR close < lower_band
