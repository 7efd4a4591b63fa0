SELECT asset_id, currency, time_bucket(INTERVAL 4 HOUR, ts) AS bar_start,
       first(price ORDER BY ts, seq) AS open, max(price) AS high, min(price) AS low,
       last(price ORDER BY ts, seq) AS close,
       CAST(coalesce(sum(quote_qty), 0) AS DECIMAL(28, 8)) AS turnover
FROM {{distinct_quotes}}
GROUP BY ALL
