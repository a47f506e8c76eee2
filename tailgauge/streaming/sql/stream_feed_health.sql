WITH arrivals AS (
    SELECT 'rates' AS feed, make_timestamp(epoch_us(ingestion_time)) AS arrived,
           ticker IS NULL OR results IS NULL AS is_warned,
           epoch_ms(list_max([
               bar.t FOR bar IN results IF bar.t BETWEEN -62135596800000 AND 253402300799999
           ]))::DATE AS day
    FROM rate_documents
    UNION ALL
    SELECT 'positions', make_timestamp(epoch_us(ingestion_time)), currency_pair IS NULL OR position_size IS NULL,
           CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND date >= '0001'
                THEN try_cast(date AS DATE) END
    FROM position_lines
)
SELECT feed, make_timestamptz(epoch_us(date_trunc('hour', arrived))) AS window_start, count(*) AS row_count,
       count(*) FILTER (is_warned) AS warned_rows, count(*) FILTER (day < arrived::DATE) AS late_rows
FROM arrivals
GROUP BY ALL
