-- uses: desk_positions_upsert, instrument_check
SELECT date, currency_pair, desk, position_size, size_value AS base_size,
       CASE WHEN size_value IS NULL THEN 'not_configured'
            WHEN direction IS NULL OR direction NOT IN ('LONG', 'SHORT', 'FLAT') THEN 'bad_direction'
            WHEN position_size IS NULL THEN 'missing_size'
            WHEN direction = 'FLAT' AND position_size != 0 THEN 'flat_with_size'
            WHEN direction != 'FLAT' AND round(position_size / size_value, 14) > 1.2 THEN 'above_band'
            WHEN direction != 'FLAT' AND round(position_size / size_value, 14) < 0.8 THEN 'below_band' END AS finding
FROM desk_positions_upsert
LEFT JOIN (SELECT * FROM instrument_check WHERE status = 'ok') USING (currency_pair)
WHERE finding IS NOT NULL
