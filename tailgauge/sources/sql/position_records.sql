SELECT file_path, modified_at, line,
       CASE WHEN json_valid(line) THEN CASE WHEN json_type(line) = 'OBJECT' THEN line::JSON END END AS record
FROM (SELECT file_path, modified_at, unnest(string_split(body, chr(10))) AS line FROM position_files)
WHERE trim(line, ' ' || chr(9) || chr(13)) != ''
