-- uses: var_fact, usd_conversion_rates
WITH routed AS (
    SELECT fact.*, usd_per_unit,
           CASE WHEN starts_with(currency_pair, 'USD') OR ends_with(currency_pair, 'USD') THEN 'direct'
                WHEN usd_per_unit IS NOT NULL THEN 'converted'
                ELSE 'no_route' END AS method
    FROM var_fact fact
    LEFT JOIN usd_conversion_rates route ON route.date = fact.date AND currency = currency_pair[1:3]
)
SELECT date, currency_pair, var_95_usd AS reported_var_usd,
       CASE method WHEN 'direct' THEN var_95_usd WHEN 'converted' THEN var_95_base_currency * usd_per_unit END
           AS converted_var_usd,
       method
FROM routed
