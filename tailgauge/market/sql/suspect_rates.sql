-- uses: rates_upsert
WITH checked AS (
    SELECT date, currency_pair, close,
           list_count([open, close, high, low]) < 4 AS missing_price,
           open <= 0 OR close <= 0 OR high <= 0 OR low <= 0 AS not_positive,
           high < low AS inverted_range,
           high >= low AND NOT (open BETWEEN low AND high AND close BETWEEN low AND high AND vwap BETWEEN low AND high)
               AS outside_range,
           count(close) OVER five = 5 AND min(close) OVER five = max(close) OVER five AS frozen
    FROM rates_upsert
    WINDOW five AS (PARTITION BY currency_pair ORDER BY date ROWS 4 PRECEDING)
)
SELECT date, currency_pair, finding, close
FROM checked UNPIVOT (holds FOR finding IN (missing_price, not_positive, inverted_range, outside_range, frozen))
WHERE holds
