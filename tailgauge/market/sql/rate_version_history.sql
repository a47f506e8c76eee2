-- uses: rate_deliveries
WITH starts AS (
    SELECT *
    FROM rate_deliveries
    WINDOW bar AS (PARTITION BY date, currency_pair ORDER BY ingestion_time)
    QUALIFY row_number() OVER bar = 1 OR close IS DISTINCT FROM lag(close) OVER bar
)
SELECT date, currency_pair, (row_number() OVER bar)::INTEGER AS version, close, source_file,
       ingestion_time AS valid_from, lead(ingestion_time) OVER bar AS valid_to
FROM starts
WINDOW bar AS (PARTITION BY date, currency_pair ORDER BY ingestion_time)
