-- uses: daily_returns
SELECT *, avg(volatility_30d) OVER (PARTITION BY date) AS market_volatility_30d
FROM (
    SELECT date, currency_pair, stddev_samp(daily_return) OVER recent AS volatility_30d
    FROM daily_returns
    WINDOW recent AS (PARTITION BY currency_pair ORDER BY date ROWS 29 PRECEDING)
)
