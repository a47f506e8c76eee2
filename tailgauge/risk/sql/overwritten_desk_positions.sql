-- uses: positions_upsert, desk_positions_upsert
SELECT date, currency_pair, kept.desk AS kept_desk, count(*) AS overwritten_desks,
       sum(if(lost.direction = 'LONG', coalesce(lost.position_size, 0), 0)) AS lost_long_size,
       sum(if(lost.direction = 'SHORT', coalesce(lost.position_size, 0), 0)) AS lost_short_size
FROM positions_upsert kept
JOIN desk_positions_upsert lost USING (date, currency_pair)
WHERE kept.desk IS NULL OR kept.desk != lost.desk
GROUP BY ALL
