-- uses: desk_positions_upsert
WITH steps AS (
    SELECT *, if(direction = 'FLAT', 0, if(direction = 'LONG', position_size, -position_size)) AS signed_size,
           lag(signed_size) OVER holding AS size_before, lag(direction) OVER holding || '>' || direction AS switch
    FROM desk_positions_upsert
    WHERE direction = 'FLAT' OR (direction IN ('LONG', 'SHORT') AND position_size IS NOT NULL)
    WINDOW holding AS (PARTITION BY desk, currency_pair ORDER BY date)
)
SELECT desk, currency_pair, date_trunc('month', date)::DATE AS month_start, count(*)::INTEGER AS day_count,
       (count(*) FILTER (direction = 'FLAT'))::INTEGER AS flat_days,
       (count(*) FILTER (switch IN ('LONG>SHORT', 'SHORT>LONG')))::INTEGER AS reversals,
       sum(coalesce(abs(signed_size - size_before), 0)) AS turnover
FROM steps
GROUP BY ALL
