-- uses: rate_deliveries
WITH compared AS (
    SELECT own.date, currency_pair, own.ingestion_time, own.close, max(earlier.date) AS prev_date,
           max((earlier.date, earlier.ingestion_time, earlier.close))[3] AS prev_close
    FROM rate_deliveries own JOIN rate_deliveries earlier USING (currency_pair)
    WHERE earlier.date < own.date AND earlier.ingestion_time <= own.ingestion_time
    GROUP BY ALL
)
SELECT *, close / prev_close - 1 AS move
FROM compared
WHERE prev_close != 0 AND 100 * abs(close::DECIMAL(30, 6) - prev_close) >= 15 * abs(prev_close::DECIMAL(30, 6))
