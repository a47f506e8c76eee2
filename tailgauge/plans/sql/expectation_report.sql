-- uses: return_candidates
SELECT * FROM (
    SELECT 'currency_pair_not_null' AS rule, 'warn' AS action, count(*) AS checked_rows,
           count(*) - count(currency_pair) AS failed_rows
    FROM position_lines
    UNION ALL SELECT 'valid_position', 'warn', count(*), count(*) - count(position_size) FROM position_lines
    UNION ALL SELECT 'valid_ticker', 'warn', count(*), count(*) - count(ticker) FROM rate_documents
    UNION ALL SELECT 'valid_results', 'warn', count(*), count(*) - count(results) FROM rate_documents
    UNION ALL SELECT 'valid_return', 'drop', count(*), count(*) FILTER (is_dropped) FROM return_candidates
    UNION ALL SELECT 'reasonable_return', 'fail', count(*), count(*) FILTER (is_implausible) FROM return_candidates
)
