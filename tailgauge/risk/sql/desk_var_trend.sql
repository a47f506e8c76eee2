-- uses: desk_var_fact
WITH totals AS (
    SELECT date, desk, sum(var_95_usd) AS total, rank() OVER (PARTITION BY desk ORDER BY date) AS place
    FROM desk_var_fact
    WHERE var_95_usd IS NOT NULL
    GROUP BY date, desk
)
SELECT today.date, desk, today.total AS var_95_usd, avg(earlier.total) AS mean_var_usd,
       CASE WHEN count(*) > 1 THEN regr_slope(earlier.total, earlier.date - today.date) END AS slope_usd_per_day,
       CASE WHEN slope_usd_per_day > 0.005 THEN 'rising'
            WHEN slope_usd_per_day < -0.005 THEN 'falling'
            WHEN count(*) > 1 THEN 'steady' END AS trend
FROM totals today JOIN totals earlier USING (desk)
WHERE today.place - earlier.place BETWEEN 0 AND 29
GROUP BY today.date, desk, today.total
