-- uses: valued_positions
SELECT date, currency_pair, var_95_usd, ((count(scenario_return) + 19) // 20)::INTEGER AS tail_count,
       list_avg(list(scenario_return ORDER BY side * scenario_return NULLS LAST)[1:tail_count]) AS tail_mean_return,
       position_size * abs(tail_mean_return) * to_usd AS shortfall_usd
FROM valued_positions
JOIN trailing_lookback USING (date, currency_pair)
WHERE grain = 'pair' AND side != 0
GROUP BY date, currency_pair, var_95_usd, position_size, to_usd
