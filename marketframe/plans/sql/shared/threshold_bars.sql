SELECT symbol, bar_type, bar_id, arg_max(ts, trade_id) AS ts,
       arg_min(price, trade_id) AS open, max(price) AS high, min(price) AS low,
       arg_max(price, trade_id) AS close,
       sum(CAST(price AS DOUBLE) * qty) / nullif(sum(qty), 0) AS vwap,
       CAST(sum(qty) AS DECIMAL(28, 8)) AS vol, count(*) AS cnt
FROM {{trade_bar_ids}}
GROUP BY symbol, bar_type, bar_id
