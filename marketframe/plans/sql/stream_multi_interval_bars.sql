SELECT symbol, bar_start,
       bar_start + to_minutes(CASE bar_interval WHEN '5min' THEN 5 WHEN '30min' THEN 30 ELSE 1440 END) AS bar_end,
       open, high, low, close, vwap, vol, cnt
FROM {{multi_interval_bars}}
WHERE bar_end + INTERVAL 10 MINUTE <= (SELECT max(ts) FROM {{valid_trades}})
