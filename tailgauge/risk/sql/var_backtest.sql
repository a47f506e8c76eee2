-- uses: desk_var_fact, daily_returns
SELECT held.date, held.currency_pair, desk, later.date AS next_date, var_95_usd,
       exposure_usd * daily_return AS pnl_usd, -pnl_usd > var_95_usd + 0.005 AS breach
FROM desk_var_fact held
ASOF JOIN daily_returns later ON later.currency_pair = held.currency_pair AND later.date > held.date
WHERE exposure_usd != 0 AND var_95_usd IS NOT NULL AND daily_return IS NOT NULL
