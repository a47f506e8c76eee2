-- uses: valued_positions, numbered_returns
WITH moves AS (
    SELECT today.date AS scenario_date, today.currency_pair,
           (today.close_rate::DECIMAL(38, 6) - earlier.close_rate) / nullif(earlier.close_rate, 0) AS move
    FROM numbered_returns today
    LEFT JOIN numbered_returns earlier
      ON earlier.currency_pair = today.currency_pair AND earlier.place = today.place - 10
), tails AS (
    SELECT date, currency_pair, quantile_cont(move, 0.05) AS fall, quantile_cont(move, 0.95) AS rise
    FROM trailing_lookback JOIN moves USING (currency_pair, scenario_date)
    GROUP BY ALL
)
SELECT date, currency_pair, if(side = 0, 0, position_size * abs(if(side = 1, fall, rise)) * to_usd) AS var_10d_usd,
       var_95_usd * sqrt(10) AS scaled_var_usd
FROM valued_positions
JOIN tails USING (date, currency_pair)
WHERE grain = 'pair'
