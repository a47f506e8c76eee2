-- uses: typed_lines
SELECT *, row_number() OVER (
    ORDER BY ingestion_time, source_file, desk NULLS FIRST, direction NULLS FIRST, position_size NULLS FIRST
) AS standing
FROM typed_lines
WHERE date IS NOT NULL AND currency_pair IS NOT NULL
