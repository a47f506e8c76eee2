-- uses: latest_book, daily_returns
WITH together AS (
    SELECT a.currency_pair AS pair_a, b.currency_pair AS pair_b, count(*) AS shared_desks
    FROM latest_book a JOIN latest_book b ON a.desk = b.desk AND a.currency_pair < b.currency_pair
    GROUP BY ALL
), common AS (
    SELECT pair_a, pair_b, a.daily_return AS x, b.daily_return AS y
    FROM together
    JOIN daily_returns a ON a.currency_pair = pair_a
    JOIN daily_returns b ON b.currency_pair = pair_b AND b.date = a.date
    WHERE x IS NOT NULL AND y IS NOT NULL
)
SELECT pair_a, pair_b, shared_desks, count(x)::INTEGER AS common_days,
       CASE WHEN count(x) >= 30 AND min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS correlation
FROM together LEFT JOIN common USING (pair_a, pair_b)
GROUP BY ALL
