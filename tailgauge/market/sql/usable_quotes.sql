-- uses: rates_upsert
SELECT date, currency_pair, close, currency_pair[1:3] AS base, currency_pair[4:6] AS quote
FROM rates_upsert
WHERE regexp_full_match(currency_pair, '[A-Z]{6}') AND close > 0
