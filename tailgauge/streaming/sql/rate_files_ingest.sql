-- uses: rate_records
SELECT file_path AS source_file,
       CASE WHEN json_type(record, '$.ticker') = 'VARCHAR' THEN record ->> '$.ticker' END AS ticker,
       CASE WHEN json_type(record, '$.results') = 'ARRAY' THEN [
           CASE WHEN json_type(bar) = 'OBJECT' THEN {
               t: CASE WHEN json_type(bar, '$.t') != 'VARCHAR' AND try_cast(bar ->> '$.t' AS DOUBLE) % 1 = 0
                       THEN try_cast(bar ->> '$.t' AS BIGINT) END,
               o: CASE WHEN json_type(bar, '$.o') != 'VARCHAR' THEN try_cast(bar ->> '$.o' AS DOUBLE) END,
               c: CASE WHEN json_type(bar, '$.c') != 'VARCHAR' THEN try_cast(bar ->> '$.c' AS DOUBLE) END,
               h: CASE WHEN json_type(bar, '$.h') != 'VARCHAR' THEN try_cast(bar ->> '$.h' AS DOUBLE) END,
               l: CASE WHEN json_type(bar, '$.l') != 'VARCHAR' THEN try_cast(bar ->> '$.l' AS DOUBLE) END,
               n: CASE WHEN json_type(bar, '$.n') != 'VARCHAR' AND try_cast(bar ->> '$.n' AS DOUBLE) % 1 = 0
                       THEN try_cast(bar ->> '$.n' AS BIGINT) END,
               v: CASE WHEN json_type(bar, '$.v') != 'VARCHAR' THEN try_cast(bar ->> '$.v' AS DOUBLE) END,
               vw: CASE WHEN json_type(bar, '$.vw') != 'VARCHAR' THEN try_cast(bar ->> '$.vw' AS DOUBLE) END
           } END
           FOR bar IN json_extract(record, '$.results[*]')
       ] END AS results,
       modified_at AS ingestion_time
FROM rate_records
