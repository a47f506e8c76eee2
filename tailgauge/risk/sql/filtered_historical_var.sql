-- uses: valued_positions, ewma_volatilities
WITH surprises AS (
    SELECT currency_pair, date AS scenario_date,
           daily_return / nullif(lag(ewma_volatility) OVER (PARTITION BY currency_pair ORDER BY date), 0) AS surprise
    FROM ewma_volatilities
), tails AS (
    SELECT date, currency_pair, quantile_cont(surprise * ewma_volatility, [0.05, 0.95]) AS moves
    FROM trailing_lookback
    JOIN surprises USING (currency_pair, scenario_date)
    JOIN ewma_volatilities USING (date, currency_pair)
    GROUP BY ALL
)
SELECT date, currency_pair, var_95_usd,
       if(side = 0, 0, position_size * abs(moves[if(side = 1, 1, 2)]) * to_usd) AS filtered_var_usd
FROM valued_positions
JOIN tails USING (date, currency_pair)
WHERE grain = 'pair'
