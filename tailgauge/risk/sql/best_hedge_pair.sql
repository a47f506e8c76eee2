-- uses: replayed_results
WITH points AS (
    SELECT desk, held.currency_pair, pnl_usd, coalesce(daily_return, 0) AS move
    FROM latest_book held
    JOIN replayed_results USING (desk)
    LEFT JOIN daily_returns past ON past.currency_pair = held.currency_pair AND past.date = scenario_date
), best AS (
    SELECT desk, currency_pair, -covar_pop(pnl_usd, move) / var_pop(move) AS hedge_exposure_usd,
           corr(pnl_usd, move) ** 2 AS variance_reduction
    FROM points
    GROUP BY desk, currency_pair
    HAVING count(*) >= 30 AND count(DISTINCT pnl_usd) > 1 AND count(DISTINCT move) > 1
    QUALIFY variance_reduction >= max(variance_reduction) OVER (PARTITION BY desk) - 1e-9
)
SELECT * FROM best QUALIFY currency_pair = min(currency_pair) OVER (PARTITION BY desk)
