-- uses: numbered_returns
SELECT today.date, today.currency_pair, scenario.date AS scenario_date, recency::INTEGER AS recency,
       scenario.daily_return AS scenario_return
FROM (SELECT *, unnest(generate_series(1, 30)) AS recency FROM numbered_returns) today
JOIN numbered_returns scenario
  ON scenario.currency_pair = today.currency_pair AND scenario.place = today.place + 1 - recency
WHERE today.date >= DATE '2025-01-01' AND today.date - scenario.date <= 35
