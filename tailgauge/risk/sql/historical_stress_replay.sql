-- uses: replayed_results
SELECT desk, (rank() OVER (PARTITION BY desk ORDER BY pnl_usd, scenario_date))::INTEGER AS loss_rank,
       scenario_date, pnl_usd, priced_positions
FROM replayed_results
QUALIFY loss_rank <= 10
