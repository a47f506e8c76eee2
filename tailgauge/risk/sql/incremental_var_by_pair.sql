-- uses: latest_pair_results
SELECT currency_pair, net_exposure_usd,
       (SELECT abs(quantile_cont(total, 0.05))
        FROM (SELECT sum(result) AS total FROM latest_pair_results GROUP BY scenario_date)) AS firm_var_usd,
       (SELECT abs(quantile_cont(total, 0.05))
        FROM (SELECT sum(if(other.currency_pair = closed.currency_pair, 0, result)) AS total
              FROM latest_pair_results other
              WHERE result IS NOT NULL
              GROUP BY scenario_date)) AS var_without_pair_usd
FROM (SELECT currency_pair, max(net_exposure_usd) AS net_exposure_usd FROM latest_pair_results GROUP BY ALL) closed
