-- uses: position_records
SELECT CASE WHEN json_type(record, '$.date') = 'VARCHAR' THEN record ->> '$.date' END AS date,
       CASE WHEN json_type(record, '$.currency_pair') = 'VARCHAR'
            THEN record ->> '$.currency_pair' END AS currency_pair,
       CASE WHEN json_type(record, '$.desk') = 'VARCHAR' THEN record ->> '$.desk' END AS desk,
       CASE WHEN json_type(record, '$.direction') = 'VARCHAR' THEN record ->> '$.direction' END AS direction,
       CASE WHEN json_type(record, '$.position_size') != 'VARCHAR'
            THEN try_cast(record ->> '$.position_size' AS DOUBLE) END AS position_size,
       string_split(file_path, '/')[-1] AS source_file,
       modified_at AS ingestion_time
FROM position_records
