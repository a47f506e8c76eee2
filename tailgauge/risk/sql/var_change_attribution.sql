-- uses: valued_positions
WITH factors AS (
    SELECT date, currency_pair, desk, if(side = 0, 0, position_size) AS s,
           abs(if(side = -1, percentile_95, percentile_5)) AS t, to_usd AS f
    FROM valued_positions
    WHERE grain = 'desk'
), effects AS (
    SELECT b.date, b.currency_pair, b.desk, a.date AS previous_date,
           [if(abs(effect) < 0.0001, 0, effect)
            FOR effect IN [(b.s - a.s) * a.t * a.f, b.s * (b.t - a.t) * a.f, b.s * b.t * (b.f - a.f)]] AS parts
    FROM factors b
    ASOF JOIN factors a ON a.currency_pair = b.currency_pair AND a.desk = b.desk AND a.date < b.date
)
SELECT * EXCLUDE (parts), parts[1] AS size_effect, parts[2] AS tail_effect, parts[3] AS rate_effect
FROM effects
WHERE list_count(parts) = 3
