-- uses: ranked_lines
SELECT * EXCLUDE (standing)
FROM ranked_lines
QUALIFY standing = max(standing) OVER (PARTITION BY date, currency_pair)
