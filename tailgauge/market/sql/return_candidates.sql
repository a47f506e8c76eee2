-- uses: rates_upsert
-- DuckDB divides decimals as doubles, so the 16 places are worked out in whole numbers.
WITH steps AS (
    SELECT today.date, today.currency_pair, today.close AS close_rate, earlier.close AS prev_close_rate,
           (earlier.close::DECIMAL(38, 6) * 1000000)::HUGEINT AS start,
           (today.close::DECIMAL(38, 6) * 1000000)::HUGEINT - start AS step
    FROM rates_upsert today
    ASOF LEFT JOIN rates_upsert earlier ON earlier.currency_pair = today.currency_pair AND earlier.date < today.date
)
SELECT date, currency_pair, close_rate, prev_close_rate,
       sign(step) * sign(start) * ((abs(step) * 20000000000000000 + abs(start)) // (2 * abs(nullif(start, 0)))) / 1e16
           AS daily_return,
       prev_close_rate IS NOT NULL AND daily_return IS NULL AS is_dropped,
       coalesce(start != 0 AND 100 * abs(step) >= 15 * abs(start), false) AS is_implausible
FROM steps
