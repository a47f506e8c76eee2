-- uses: latest_fact
SELECT currency_pair, var_95_usd, sum(var_95_usd) OVER () AS total_var_95_usd,
       var_95_usd / nullif(total_var_95_usd, 0) AS share
FROM latest_fact
