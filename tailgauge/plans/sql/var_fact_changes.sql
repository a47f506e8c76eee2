-- uses: var_fact, daily_risk_run
SELECT date, currency_pair,
       CASE WHEN a.date IS NULL THEN 'insert' WHEN b.date IS NULL THEN 'delete' ELSE 'update' END AS change_type,
       a.var_95_usd AS old_var_95_usd, b.var_95_usd AS new_var_95_usd
FROM var_fact a
FULL JOIN daily_risk_run b USING (date, currency_pair)
WHERE change_type != 'update'
   OR a.desk IS DISTINCT FROM b.desk
   OR a.direction IS DISTINCT FROM b.direction
   OR a.position_size IS DISTINCT FROM b.position_size
   OR a.current_rate IS DISTINCT FROM b.current_rate
   OR list_bool_or([coalesce(abs(x[1] - x[2]) > x[3], x[1] IS DISTINCT FROM x[2]) FOR x IN [
          [a.percentile_5, b.percentile_5, 1e-12],
          [a.percentile_95, b.percentile_95, 1e-12],
          [a.volatility_30d, b.volatility_30d, 1e-12],
          [a.var_95_base_currency, b.var_95_base_currency, 0.005],
          [a.var_95_usd, b.var_95_usd, 0.005]
      ]])
