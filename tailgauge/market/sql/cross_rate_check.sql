-- uses: usable_quotes
SELECT c.date, c.currency_pair, c.close,
       coalesce(base_usd.close::DOUBLE, 1 / usd_base.close) / coalesce(quote_usd.close::DOUBLE, 1 / usd_quote.close)
           AS implied_rate,
       c.close / implied_rate AS rate_ratio,
       rate_ratio > 1.005 OR rate_ratio < 0.995 AS flagged
FROM usable_quotes c
LEFT JOIN usable_quotes base_usd ON base_usd.date = c.date AND base_usd.currency_pair = c.base || 'USD'
LEFT JOIN usable_quotes usd_base ON usd_base.date = c.date AND usd_base.currency_pair = 'USD' || c.base
LEFT JOIN usable_quotes quote_usd ON quote_usd.date = c.date AND quote_usd.currency_pair = c.quote || 'USD'
LEFT JOIN usable_quotes usd_quote ON usd_quote.date = c.date AND usd_quote.currency_pair = 'USD' || c.quote
WHERE c.base != 'USD' AND c.quote != 'USD' AND implied_rate IS NOT NULL
