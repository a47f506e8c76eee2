-- uses: typed_lines
WITH reported AS (
    SELECT lower(trim(desk, ' ')) AS folded, desk AS spelling, date, count(*) AS lines
    FROM typed_lines
    WHERE desk IS NOT NULL AND currency_pair IS NOT NULL AND date < DATE '2025-12-16'
    GROUP BY ALL
), expected AS (
    SELECT folded, last(spelling ORDER BY lines, spelling) AS desk,
           unnest(range(min(date), DATE '2025-12-16', INTERVAL 1 DAY))::DATE AS date
    FROM reported
    GROUP BY folded
), missing AS (
    SELECT desk, date, date - row_number() OVER (PARTITION BY desk ORDER BY date)::INTEGER AS run
    FROM expected ANTI JOIN reported USING (folded, date)
)
SELECT desk, min(date) AS from_date, max(date) AS to_date, count(*)::INTEGER AS missing_days,
       to_date = DATE '2025-12-15' AS is_ongoing
FROM missing
GROUP BY desk, run
