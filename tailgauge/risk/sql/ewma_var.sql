-- uses: valued_positions, ewma_volatilities
SELECT date, currency_pair, var_95_usd, ewma_volatility,
       if(side = 0, 0, 1.644854 * ewma_volatility * position_size * to_usd) AS ewma_var_usd
FROM valued_positions
JOIN ewma_volatilities USING (date, currency_pair)
WHERE grain = 'pair'
