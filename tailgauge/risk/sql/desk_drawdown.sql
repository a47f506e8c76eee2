-- uses: var_backtest
WITH days AS (
    SELECT desk, next_date AS date, sum(pnl_usd) AS pnl_usd FROM var_backtest GROUP BY desk, next_date
), running AS (
    SELECT *, sum(pnl_usd) OVER (PARTITION BY desk ORDER BY date) AS cumulative_pnl_usd FROM days
)
SELECT *, max(greatest(cumulative_pnl_usd, 0)) OVER (PARTITION BY desk ORDER BY date) AS peak_pnl_usd,
       peak_pnl_usd - cumulative_pnl_usd AS drawdown_usd
FROM running
