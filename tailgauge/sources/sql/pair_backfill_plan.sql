-- uses: instrument_check, rates_upsert
WITH starts AS (
    SELECT currency_pair, coalesce(min(date), DATE '2025-01-01') AS start
    FROM instrument_check LEFT JOIN rates_upsert USING (currency_pair)
    WHERE status = 'ok'
    GROUP BY currency_pair
), days AS (
    SELECT currency_pair, start + unnest(generate_series(0, DATE '2025-12-16' - start))::INTEGER AS date FROM starts
), expected AS (
    SELECT currency_pair, date, close, count(close) OVER (PARTITION BY currency_pair ORDER BY date) AS closes_so_far
    FROM days LEFT JOIN rates_upsert USING (currency_pair, date)
    WHERE dayname(date) != 'Saturday'
)
SELECT currency_pair, min(date) AS from_date, max(date) AS to_date, count(*)::INTEGER AS missing_days,
       format('{}_{}_{}.json', currency_pair, from_date, to_date) AS landing_file
FROM expected
WHERE close IS NULL
GROUP BY currency_pair, closes_so_far
