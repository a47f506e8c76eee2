-- uses: daily_returns
WITH histories AS (
    SELECT *, list(daily_return * daily_return) FILTER (daily_return IS NOT NULL) OVER so_far AS squares
    FROM daily_returns
    WINDOW so_far AS (PARTITION BY currency_pair ORDER BY date)
)
SELECT date, currency_pair, daily_return,
       sqrt(list_reduce(squares, lambda variance, square: 0.94 * variance + 0.06 * square)) AS ewma_volatility
FROM histories
