-- uses: var_fact
SELECT * EXCLUDE (percentile_5, percentile_95), (count(*) OVER newer)::INTEGER AS days_ago
FROM var_fact
WINDOW newer AS (PARTITION BY currency_pair, desk ORDER BY date ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
