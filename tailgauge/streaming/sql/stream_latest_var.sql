-- uses: var_fact
SELECT currency_pair, date, desk, direction, position_size, current_rate, var_95_usd
FROM var_fact
QUALIFY date = max(date) OVER (PARTITION BY currency_pair)
