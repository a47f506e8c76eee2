-- uses: rate_files_ingest
SELECT * FROM (SELECT * FROM rate_documents UNION ALL BY NAME SELECT * FROM rate_files_ingest)
