-- uses: valued_positions, usd_conversion_rates
WITH legs AS (
    SELECT date, unnest([currency_pair[1:3], currency_pair[4:6]]) AS currency,
           side * position_size * unnest([1, -current_rate::DOUBLE]) AS amount
    FROM valued_positions
    WHERE grain = 'desk' AND side != 0 AND position_size IS NOT NULL AND current_rate > 0
      AND regexp_full_match(currency_pair, '[A-Z]{6}')
)
SELECT date, currency, count(*) AS leg_count, sum(amount) AS net_amount,
       if(currency = 'USD', 0, -0.01 * net_amount * usd_per_unit) AS shock_pnl_usd
FROM legs LEFT JOIN usd_conversion_rates USING (date, currency)
GROUP BY date, currency, usd_per_unit
