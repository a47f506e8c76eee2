-- uses: usable_quotes
WITH RECURSIVE links AS (
    SELECT date, currency_pair, unnest([base, quote]) AS currency, unnest([quote, base]) AS neighbour,
           unnest([close::DOUBLE, 1 / close]) AS factor
    FROM usable_quotes
), routes (date, currency, hops, via_pair, usd_per_unit) USING KEY (date, currency) AS (
    SELECT DISTINCT date, currency, 0, NULL::VARCHAR, 1::DOUBLE FROM links WHERE currency = 'USD'
    UNION ALL
    SELECT links.date, links.currency, min(routes.hops) + 1, min(currency_pair),
           arg_min(routes.usd_per_unit * factor, currency_pair)
    FROM routes
    JOIN links ON links.date = routes.date AND links.neighbour = routes.currency
    ANTI JOIN recurring.routes known ON known.date = links.date AND known.currency = links.currency
    GROUP BY links.date, links.currency
)
SELECT * FROM (SELECT DISTINCT date, currency FROM links) LEFT JOIN routes USING (date, currency)
