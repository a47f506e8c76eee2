-- uses: var_fact
WITH shares AS (
    SELECT date, currency_pair, row_number() OVER largest_first AS place,
           var_95_usd / sum(var_95_usd) OVER (PARTITION BY date) AS share,
           sum(var_95_usd) OVER largest_first / sum(var_95_usd) OVER (PARTITION BY date) AS share_so_far
    FROM var_fact
    WHERE var_95_usd > 0
    WINDOW largest_first AS (PARTITION BY date ORDER BY var_95_usd DESC, currency_pair)
)
SELECT date, count(*) AS pair_count, max(currency_pair) FILTER (place = 1) AS top_pair,
       sum(share) FILTER (place <= 3) AS top3_share, sum(share * share) AS concentration_index,
       1 + count(*) FILTER (round(share_so_far, 13) < 0.8) AS pairs_for_80pct
FROM shares
GROUP BY date
