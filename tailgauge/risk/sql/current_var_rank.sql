-- uses: latest_fact
SELECT currency_pair, desk, var_95_base_currency, var_95_usd,
       (rank() OVER (ORDER BY var_95_usd DESC NULLS LAST, currency_pair))::INTEGER AS var_rank
FROM latest_fact
