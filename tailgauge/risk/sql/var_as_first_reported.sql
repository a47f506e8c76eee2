-- uses: rate_deliveries, ranked_lines, var_fact
WITH held AS (
    SELECT *, epoch_us((date + 1)::TIMESTAMP) AS day_end
    FROM ranked_lines
    WHERE date >= DATE '2025-01-01' AND epoch_us(ingestion_time) < day_end
    QUALIFY standing = max(standing) OVER (PARTITION BY date, currency_pair)
), known AS (
    SELECT held.date, held.currency_pair, bar.date AS bar_date, arg_max_null(close, bar.ingestion_time) AS close
    FROM held
    JOIN rate_deliveries bar
      ON bar.currency_pair = held.currency_pair AND bar.date <= held.date AND epoch_us(bar.ingestion_time) < day_end
    GROUP BY ALL
), moves AS (
    SELECT *, lag(close) OVER (PARTITION BY date, currency_pair ORDER BY bar_date) AS earlier,
           (close::DECIMAL(38, 6) - earlier) / nullif(earlier, 0) AS move
    FROM known
    QUALIFY earlier IS NULL OR move IS NOT NULL
), tails AS (
    SELECT date, currency_pair, arg_max_null(close, bar_date) AS first_rate,
           list(move ORDER BY bar_date DESC)[1:30] AS newest
    FROM moves
    WHERE date - bar_date <= 35
    GROUP BY date, currency_pair
    HAVING max(bar_date) = date
)
SELECT date, currency_pair, held.position_size AS first_position_size, first_rate,
       if(held.direction IN ('LONG', 'SHORT'),
          held.position_size * if(starts_with(currency_pair, 'USD'), 1, first_rate::DOUBLE) * abs(if(
              held.direction = 'LONG',
              list_aggregate(newest, 'quantile_cont', 0.05), list_aggregate(newest, 'quantile_cont', 0.95)
          )),
          0) AS first_var_95_usd,
       var_95_usd AS final_var_95_usd
FROM held
JOIN tails USING (date, currency_pair)
LEFT JOIN var_fact USING (date, currency_pair)
