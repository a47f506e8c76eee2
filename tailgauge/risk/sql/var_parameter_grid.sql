-- uses: valued_positions, numbered_returns
WITH lookbacks AS (
    SELECT date, currency_pair, place, unnest([30, 60, 250]) AS lookback_rows, unnest([35, 70, 292]) AS lookback_days
    FROM numbered_returns
), tails AS (
    SELECT today.date, today.currency_pair, lookback_rows,
           quantile_cont(daily_return, [0.05, 0.025, 0.01]) AS lows,
           quantile_cont(daily_return, [0.95, 0.975, 0.99]) AS highs
    FROM lookbacks today
    JOIN numbered_returns scenario USING (currency_pair)
    WHERE today.place - scenario.place BETWEEN 0 AND lookback_rows - 1 AND today.date - scenario.date <= lookback_days
    GROUP BY ALL
), figures AS (
    SELECT date, side, position_size, to_usd, lookback_rows,
           unnest([0.950, 0.975, 0.990]) AS confidence, unnest(if(side = 1, lows, highs)) AS tail
    FROM valued_positions
    JOIN tails USING (date, currency_pair)
    WHERE grain = 'pair'
)
SELECT date, confidence, lookback_rows, sum(amount) AS var_usd, count(amount) AS position_count
FROM (SELECT *, if(side = 0, 0, position_size * abs(tail) * to_usd) AS amount FROM figures)
GROUP BY ALL
