-- uses: ranked_lines
WITH lines AS (
    SELECT *, CASE direction WHEN 'LONG' THEN position_size WHEN 'SHORT' THEN -position_size ELSE 0 END AS amount,
           row_number() OVER (PARTITION BY date, currency_pair, desk ORDER BY ingestion_time, standing DESC) AS early,
           row_number() OVER (PARTITION BY date, currency_pair, desk ORDER BY standing DESC) AS late
    FROM ranked_lines
), compared AS (
    SELECT desk, date, old.amount AS old_amount, new.amount AS new_amount,
           old.direction IS DISTINCT FROM new.direction
               OR old.position_size IS DISTINCT FROM new.position_size AS is_restated,
           make_timestamp(epoch_us(new.ingestion_time))::DATE - date AS delay
    FROM (FROM lines WHERE early = 1) old JOIN (FROM lines WHERE late = 1) new USING (date, currency_pair, desk)
)
SELECT desk, date_trunc('month', date)::DATE AS month_start, count(*) AS position_count,
       count(*) FILTER (is_restated) AS restated_count,
       count(*) FILTER (sign(old_amount) * sign(new_amount) = -1) AS reversed_count,
       max(abs(new_amount / nullif(old_amount, 0) - 1)) AS largest_change,
       max(delay) FILTER (is_restated)::INTEGER AS longest_delay_days
FROM compared
GROUP BY desk, month_start
