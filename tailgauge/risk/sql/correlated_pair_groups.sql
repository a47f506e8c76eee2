-- uses: pair_correlations
WITH RECURSIVE links AS (
    SELECT unnest([pair_a, pair_b]) AS origin, unnest([pair_b, pair_a]) AS target
    FROM pair_correlations
    WHERE abs(correlation) >= 0.6
), reach AS (
    SELECT currency_pair, currency_pair AS member FROM latest_book
    UNION
    SELECT currency_pair, target FROM reach JOIN links ON origin = member
)
SELECT reach.currency_pair, min(member) AS group_id, count(DISTINCT member) AS group_size,
       sum(var_95_usd) AS group_var_usd
FROM reach JOIN latest_book ON latest_book.currency_pair = member
GROUP BY ALL
