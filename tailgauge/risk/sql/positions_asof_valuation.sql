-- uses: desk_positions_upsert, rates_upsert
SELECT held.date, held.currency_pair, desk, quote.date AS rate_date, close AS rate,
       (held.date - quote.date)::INTEGER AS rate_age_days,
       if(direction IN ('LONG', 'SHORT'),
          if(direction = 'LONG', 1, -1) * position_size * if(starts_with(held.currency_pair, 'USD'), 1, close::DOUBLE),
          0) AS value_usd
FROM desk_positions_upsert held
ASOF LEFT JOIN (SELECT * FROM rates_upsert WHERE close > 0) quote
  ON quote.currency_pair = held.currency_pair AND quote.date <= held.date
