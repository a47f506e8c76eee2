-- uses: position_files_ingest
SELECT * FROM (SELECT * FROM position_lines UNION ALL BY NAME SELECT * FROM position_files_ingest)
