-- uses: daily_var_history
SELECT date, sum(var_95_usd) AS var_95_usd, count(*) AS position_count
FROM daily_var_history
WHERE days_ago <= 30
GROUP BY date
