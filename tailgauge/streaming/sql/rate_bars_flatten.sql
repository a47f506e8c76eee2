SELECT CASE WHEN bar.t BETWEEN epoch_ms(TIMESTAMP '0001-01-01') AND epoch_ms(TIMESTAMP '9999-12-31 23:59:59.999')
            THEN epoch_ms(bar.t)::DATE END AS date,
       string_split(ticker, ':')[2] AS currency_pair,
       try_cast(bar.o::VARCHAR AS DECIMAL(18, 6)) AS open,
       try_cast(bar.c::VARCHAR AS DECIMAL(18, 6)) AS close,
       try_cast(bar.h::VARCHAR AS DECIMAL(18, 6)) AS high,
       try_cast(bar.l::VARCHAR AS DECIMAL(18, 6)) AS low,
       try_cast(bar.n AS INTEGER) AS number_of_transactions,
       try_cast(trunc(bar.v) AS BIGINT) AS trading_volume,
       try_cast(bar.vw::VARCHAR AS DECIMAL(18, 6)) AS vwap,
       source_file,
       ingestion_time
FROM (SELECT ticker, source_file, ingestion_time, unnest(results) AS bar FROM rate_documents)
