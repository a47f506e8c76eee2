-- uses: return_candidates
SELECT date, currency_pair, close_rate, prev_close_rate, daily_return
FROM return_candidates
WHERE NOT is_dropped
