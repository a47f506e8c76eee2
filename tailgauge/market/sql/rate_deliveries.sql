-- uses: rate_bars_flatten
SELECT *
FROM rate_bars_flatten
WHERE date IS NOT NULL AND currency_pair IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY date, currency_pair, ingestion_time
    ORDER BY source_file DESC, open DESC NULLS LAST, close DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST,
             number_of_transactions DESC NULLS LAST, trading_volume DESC NULLS LAST, vwap DESC NULLS LAST
)
