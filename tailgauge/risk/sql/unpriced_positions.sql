-- uses: var_fact
SELECT date, currency_pair, desk, direction, position_size,
       CASE WHEN quoted_days IS NULL THEN 'unknown_pair'
            WHEN list_contains(quoted_days, date) THEN 'return_dropped'
            WHEN dayname(date) = 'Saturday' THEN 'saturday'
            WHEN date < list_min(quoted_days) OR date > list_max(quoted_days) THEN 'outside_history'
            ELSE 'missing_rate' END AS reason
FROM positions_upsert
ANTI JOIN var_fact USING (date, currency_pair)
LEFT JOIN (SELECT currency_pair, list(date) AS quoted_days FROM rates_upsert GROUP BY currency_pair)
    USING (currency_pair)
WHERE date >= DATE '2025-01-01'
