-- uses: daily_var_history
SELECT date, sum(volatility_30d) AS volatility_30d_sum, count(*) AS position_count
FROM daily_var_history
WHERE days_ago <= 30
GROUP BY date
