-- uses: ranked_lines
SELECT * EXCLUDE (standing)
FROM ranked_lines
WHERE desk IS NOT NULL
QUALIFY standing = max(standing) OVER (PARTITION BY date, currency_pair, desk)
