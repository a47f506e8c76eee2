-- uses: latest_book, daily_returns
SELECT desk, past.date AS scenario_date, sum(exposure_usd * daily_return) AS pnl_usd, count(*) AS priced_positions
FROM latest_book JOIN daily_returns past USING (currency_pair)
WHERE daily_return IS NOT NULL
GROUP BY ALL
