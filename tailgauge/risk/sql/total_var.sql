-- uses: latest_fact
SELECT sum(var_95_usd) AS total_var_95_usd FROM latest_fact
