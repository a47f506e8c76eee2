-- uses: rates_upsert
SELECT currency_pair, period,
       if(period = 'week', date - dayofweek(date)::INTEGER, date_trunc('month', date)::DATE) AS period_start,
       count(*)::INTEGER AS bar_count,
       any_value(open ORDER BY date) AS open, any_value(close ORDER BY date DESC) AS close,
       max(high) AS high, min(low) AS low,
       sum(number_of_transactions)::BIGINT AS number_of_transactions,
       sum(trading_volume)::DECIMAL(38, 0) AS trading_volume,
       sum(vwap::DOUBLE * trading_volume) FILTER (trading_volume > 0)
           / sum(trading_volume::DOUBLE) FILTER (trading_volume > 0 AND vwap IS NOT NULL) AS vwap
FROM (SELECT *, unnest(['week', 'month']) AS period FROM rates_upsert)
GROUP BY ALL
