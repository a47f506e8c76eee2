-- uses: latest_fact
SELECT sum(position_size * to_usd) / 100 AS stress_loss_1pct FROM latest_fact
