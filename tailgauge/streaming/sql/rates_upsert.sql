-- uses: rate_deliveries
SELECT *
FROM rate_deliveries
QUALIFY ingestion_time = max(ingestion_time) OVER (PARTITION BY date, currency_pair)
