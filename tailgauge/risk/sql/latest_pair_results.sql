-- uses: latest_book, trailing_lookback
SELECT currency_pair, scenario_date, sum(exposure_usd) AS net_exposure_usd, net_exposure_usd * scenario_return AS result
FROM latest_book JOIN trailing_lookback USING (date, currency_pair)
GROUP BY currency_pair, scenario_date, scenario_return
