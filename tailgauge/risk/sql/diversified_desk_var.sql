-- uses: desk_var_fact, trailing_lookback
WITH exposed AS (
    SELECT * FROM desk_var_fact WHERE exposure_usd != 0
), results AS (
    SELECT date, desk, scenario_date, sum(exposure_usd * scenario_return) AS result
    FROM exposed JOIN trailing_lookback USING (date, currency_pair)
    GROUP BY ALL
), books AS (
    SELECT date, desk, count(*) AS position_count, sum(var_95_usd) AS summed_var_usd FROM exposed GROUP BY ALL
)
SELECT date, desk, position_count, count(result)::INTEGER AS scenario_count,
       abs(quantile_cont(result, 0.05)) AS diversified_var_usd, summed_var_usd
FROM books JOIN results USING (date, desk)
GROUP BY ALL
