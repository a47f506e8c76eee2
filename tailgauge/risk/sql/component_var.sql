-- uses: latest_book, trailing_lookback
WITH own AS (
    SELECT desk, currency_pair, scenario_date, exposure_usd * scenario_return AS result
    FROM latest_book JOIN trailing_lookback USING (date, currency_pair)
    WHERE scenario_return IS NOT NULL
), ranked AS (
    SELECT desk, scenario_date, sum(result) AS total,
           row_number() OVER (PARTITION BY desk ORDER BY total, scenario_date DESC) - 1 AS place,
           0.05 * (count(*) OVER (PARTITION BY desk) - 1) AS wanted_place
    FROM own
    GROUP BY desk, scenario_date
), components AS (
    SELECT desk, currency_pair, sum(result * greatest(0, 1 - abs(place - wanted_place))) AS at_tail
    FROM own JOIN ranked USING (desk, scenario_date)
    GROUP BY desk, currency_pair
)
SELECT desk, currency_pair, var_95_usd, abs(tail) AS desk_var_usd,
       sign(tail) * coalesce(at_tail, 0) AS component_var_usd
FROM latest_book
LEFT JOIN (SELECT desk, quantile_cont(total, 0.05) AS tail FROM ranked GROUP BY desk) USING (desk)
LEFT JOIN components USING (desk, currency_pair)
