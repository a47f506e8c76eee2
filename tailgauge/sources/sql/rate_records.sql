SELECT file_path, modified_at, body,
       CASE WHEN json_valid(body) THEN CASE WHEN json_type(body) = 'OBJECT' THEN body::JSON END END AS record
FROM rate_files
