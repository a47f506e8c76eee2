-- uses: replayed_results
WITH stretches AS (
    SELECT desk, scenario_date AS window_start, lead(scenario_date, 29) OVER days AS window_end,
           abs(quantile_cont(pnl_usd, 0.05) OVER (days ROWS BETWEEN CURRENT ROW AND 29 FOLLOWING)) AS amount
    FROM replayed_results
    WINDOW days AS (PARTITION BY desk ORDER BY scenario_date)
    QUALIFY window_end IS NOT NULL
), worst AS (
    SELECT desk, max(amount) OVER (PARTITION BY desk) AS stressed_var_usd, window_start, window_end,
           arg_max(amount, window_end) OVER (PARTITION BY desk) AS recent_var_usd
    FROM stretches
    QUALIFY amount >= stressed_var_usd - 0.005
)
SELECT * FROM worst QUALIFY window_start = min(window_start) OVER (PARTITION BY desk)
