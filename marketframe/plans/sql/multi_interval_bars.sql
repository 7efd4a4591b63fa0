WITH intervals AS (
    SELECT *, unnest(['5min', '30min', 'daily']) AS bar_interval,
           time_bucket(unnest([INTERVAL 5 MINUTE, INTERVAL 30 MINUTE, INTERVAL 1 DAY]), ts) AS bar_start
    FROM {{valid_trades}}
)
SELECT symbol, bar_interval, bar_start,
       arg_min(price, trade_id) AS open, max(price) AS high, min(price) AS low,
       arg_max(price, trade_id) AS close,
       sum(CAST(price AS DOUBLE) * qty) / nullif(sum(qty), 0) AS vwap,
       CAST(sum(qty) AS DECIMAL(28, 8)) AS vol, count(*) AS cnt
FROM intervals
GROUP BY symbol, bar_interval, bar_start
