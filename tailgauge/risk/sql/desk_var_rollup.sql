-- uses: desk_var_fact
WITH spread AS (
    SELECT unnest(['holding', 'desk', 'pair', 'firm']) AS level, unnest([desk, desk, '*', '*']) AS desk,
           unnest([currency_pair, '*', currency_pair, '*']) AS currency_pair, date, var_95_usd
    FROM desk_var_fact
    WHERE var_95_usd IS NOT NULL
), totals AS (
    SELECT level, desk, currency_pair, date, sum(var_95_usd) AS total FROM spread GROUP BY ALL
)
SELECT level, desk, currency_pair, date_trunc('month', date)::DATE AS month_start, count(*)::INTEGER AS day_count,
       avg(total) AS mean_var_usd, min(total) AS low_var_usd, max(total) AS high_var_usd,
       arg_max(total, date) AS closing_var_usd
FROM totals
GROUP BY ALL
