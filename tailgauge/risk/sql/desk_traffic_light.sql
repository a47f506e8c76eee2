-- uses: var_backtest, trailing_lookback
WITH next_day AS (
    SELECT * FROM var_backtest QUALIFY next_date = min(next_date) OVER (PARTITION BY date, desk)
), results AS (
    SELECT date, desk, scenario_date, sum(exposure_usd * scenario_return) AS result
    FROM next_day
    JOIN desk_var_fact USING (date, currency_pair, desk)
    JOIN trailing_lookback USING (date, currency_pair)
    GROUP BY ALL
), outcomes AS (
    SELECT *, -pnl_usd > diversified_var_usd + 0.005 AS breach
    FROM (SELECT date, desk, abs(quantile_cont(result, 0.05)) AS diversified_var_usd FROM results GROUP BY ALL)
    JOIN (SELECT date, desk, sum(pnl_usd) AS pnl_usd FROM next_day GROUP BY ALL) USING (date, desk)
), counted AS (
    SELECT *, count(*) OVER recent AS observations, count(*) FILTER (breach) OVER recent AS breaches
    FROM outcomes
    WINDOW recent AS (PARTITION BY desk ORDER BY date ROWS 249 PRECEDING)
)
SELECT *,
       list_sum([
           exp(lgamma(observations + 1) - lgamma(k + 1) - lgamma(observations - k + 1))
               * power(0.05, k) * power(0.95, observations - k)
           FOR k IN range(breaches + 1)
       ]) AS cumulative_probability,
       CASE WHEN observations < 60 THEN NULL
            WHEN cumulative_probability >= 0.9999 THEN 'red'
            WHEN cumulative_probability >= 0.95 AND breaches > 0 THEN 'yellow'
            ELSE 'green' END AS zone
FROM counted
