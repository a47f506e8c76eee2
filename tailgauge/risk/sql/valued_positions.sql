-- uses: positions_upsert, desk_positions_upsert, lookback_percentiles
SELECT held.*, daily_return, percentile_5, percentile_95, close AS current_rate,
       CASE direction WHEN 'LONG' THEN 1 WHEN 'SHORT' THEN -1 ELSE 0 END AS side,
       if(starts_with(currency_pair, 'USD'), 1, close::DOUBLE) AS to_usd,
       if(side = 0, 0, position_size * abs(if(side = 1, percentile_5, percentile_95))) AS var_95_base_currency,
       if(side = 0, 0, var_95_base_currency * to_usd) AS var_95_usd,
       if(side = 0, 0, side * position_size * to_usd) AS exposure_usd
FROM (SELECT 'pair' AS grain, * FROM positions_upsert UNION ALL SELECT 'desk', * FROM desk_positions_upsert) held
JOIN lookback_percentiles USING (date, currency_pair)
JOIN rates_upsert USING (date, currency_pair)
