-- uses: desk_var_fact
WITH compared AS (
    SELECT date, totals.desk, var_95_usd, valid_from, var_limit_usd, var_95_usd / nullif(var_limit_usd, 0) AS usage,
           CASE WHEN var_limit_usd IS NULL THEN 'no_limit'
                WHEN var_95_usd - var_limit_usd > 0.005 THEN 'above'
                ELSE 'within' END AS status
    FROM (SELECT date, desk, sum(var_95_usd) AS var_95_usd FROM desk_var_fact GROUP BY ALL) totals
    LEFT JOIN (SELECT * FROM desk_limits WHERE isfinite(var_limit_usd) AND var_limit_usd >= 0) limits
      ON limits.desk = totals.desk AND valid_from <= date
    WHERE var_95_usd IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY date, totals.desk ORDER BY valid_from DESC, var_limit_usd) = 1
), grouped AS (
    SELECT *, row_number() OVER (PARTITION BY desk ORDER BY date)
              - row_number() OVER (PARTITION BY desk, status ORDER BY date) AS island
    FROM compared
)
SELECT * EXCLUDE (island),
       if(status = 'above', min(date) OVER spell, NULL) AS spell_start,
       if(status = 'above', max(date) OVER spell, NULL) AS spell_end,
       if(status = 'above', count(*) OVER spell, NULL)::INTEGER AS spell_days
FROM grouped
WINDOW spell AS (PARTITION BY desk, status, island)
