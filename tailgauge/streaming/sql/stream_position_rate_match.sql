-- uses: typed_lines, rate_bars_flatten
SELECT line.date, line.currency_pair, desk, line.ingestion_time AS position_time, min(bar.ingestion_time) AS rate_time,
       if(rate_time < position_time, 0, (epoch_us(rate_time) - epoch_us(position_time)) // 1000000) AS wait_seconds
FROM typed_lines line
LEFT JOIN (SELECT * FROM rate_bars_flatten WHERE close IS NOT NULL) bar
  ON bar.date = line.date AND bar.currency_pair = line.currency_pair
 AND bar.ingestion_time BETWEEN line.ingestion_time - INTERVAL 48 HOURS AND line.ingestion_time + INTERVAL 48 HOURS
WHERE line.date IS NOT NULL AND line.currency_pair IS NOT NULL AND desk IS NOT NULL
GROUP BY line.date, line.currency_pair, desk, line.ingestion_time
