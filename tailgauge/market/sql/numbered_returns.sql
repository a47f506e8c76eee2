-- uses: daily_returns
SELECT *, count(*) OVER (PARTITION BY currency_pair ORDER BY date) AS place
FROM daily_returns
