SELECT *
FROM {{time_bars}}
WHERE bar_start + INTERVAL 11 MINUTE <= (SELECT max(ts) FROM {{valid_trades}})
