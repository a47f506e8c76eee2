-- uses: var_fact
WITH totals AS (
    SELECT date, sum(var_95_usd) AS total, (rank() OVER (ORDER BY date DESC))::INTEGER AS days_ago
    FROM var_fact
    GROUP BY date
)
SELECT today.date, today.total AS var_95_usd, today.total / nullif(earlier.total, 0) - 1 AS var_95_usd_delta,
       today.days_ago,
       ['↓ ', '→ ', '↑ +'][sign(var_95_usd_delta) + 2] || if(round(100 * var_95_usd_delta, 1) < 0, '-', '')
           || printf('%.1f%%', abs(round(100 * var_95_usd_delta, 1))) AS var_change_display
FROM totals today
LEFT JOIN totals earlier ON earlier.days_ago = today.days_ago + 1
