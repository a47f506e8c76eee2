-- uses: var_backtest
SELECT desk, currency_pair, count(*) AS observations, count(*) FILTER (breach) AS breaches,
       breaches / observations AS breach_rate,
       if(observations = 20 * breaches, 0, 2 * (
           coalesce(breaches * ln(nullif(breach_rate, 0) / 0.05), 0)
           + coalesce((observations - breaches) * ln(nullif(1 - breach_rate, 0) / 0.95), 0)
       )) AS likelihood_ratio,
       CASE WHEN likelihood_ratio > 3.841 THEN if(breach_rate > 0.05, 'too_many', 'too_few') ELSE 'ok' END AS verdict,
       list_max([len(run) FOR run IN string_split(string_agg(if(breach, 'x', ' '), '' ORDER BY date), ' ')])::INTEGER
           AS longest_breach_run
FROM var_backtest
GROUP BY desk, currency_pair
