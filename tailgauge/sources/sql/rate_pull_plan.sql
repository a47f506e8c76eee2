-- uses: instrument_check, rates_upsert
SELECT *,
       format('/v2/aggs/ticker/C:{}/range/1/day/{}/{}', currency_pair, from_date, to_date) AS endpoint,
       format('{}_{}_{}.json', currency_pair, from_date, to_date) AS landing_file
FROM (
    SELECT currency_pair, coalesce((SELECT max(date) FROM rates_upsert), DATE '2025-01-01') AS from_date,
           DATE '2025-12-16' AS to_date
    FROM instrument_check
    WHERE status = 'ok'
)
