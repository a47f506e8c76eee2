SELECT CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND date >= '0001'
            THEN try_cast(date AS DATE) END AS date,
       currency_pair, desk, direction,
       CASE WHEN isfinite(position_size) THEN position_size END AS position_size,
       source_file, ingestion_time
FROM position_lines
