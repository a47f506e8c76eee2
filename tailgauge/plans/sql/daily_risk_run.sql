-- uses: all_rate_documents, all_position_lines
WITH rate_documents AS (SELECT * FROM all_rate_documents), position_lines AS (SELECT * FROM all_position_lines)
SELECT * FROM ({{var_fact}})
