-- uses: desk_positions_upsert
SELECT date, currency_pair, count(*) AS desk_count,
       sum(if(direction = 'LONG', coalesce(position_size, 0), 0)) AS long_size,
       sum(if(direction = 'SHORT', coalesce(position_size, 0), 0)) AS short_size,
       long_size - short_size AS net_size
FROM desk_positions_upsert
GROUP BY date, currency_pair
