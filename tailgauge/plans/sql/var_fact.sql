-- uses: valued_positions
SELECT date, currency_pair, desk, position_size, direction, percentile_5, percentile_95,
       var_95_base_currency, var_95_usd,
       stddev_samp(daily_return) OVER recent AS volatility_30d, current_rate
FROM valued_positions
WHERE grain = 'pair'
WINDOW recent AS (PARTITION BY currency_pair ORDER BY date ROWS 29 PRECEDING)
