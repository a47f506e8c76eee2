-- uses: trailing_lookback
SELECT date, currency_pair,
       max(scenario_return) FILTER (recency = 1) AS daily_return,
       count(scenario_return)::INTEGER AS return_count,
       quantile_cont(scenario_return, 0.05) AS percentile_5,
       quantile_cont(scenario_return, 0.95) AS percentile_95
FROM trailing_lookback
GROUP BY date, currency_pair
