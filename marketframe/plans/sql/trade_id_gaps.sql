SELECT symbol, lag(trade_id) OVER by_id + 1 AS first_missing_id, trade_id - 1 AS last_missing_id,
       trade_id - first_missing_id AS missing, lag(ts) OVER by_id AS ts_before, ts AS ts_after
FROM (SELECT DISTINCT symbol, trade_id, make_timestamp(time_ms * 1000) AS ts FROM trades)
WINDOW by_id AS (PARTITION BY symbol ORDER BY trade_id)
QUALIFY missing > 0
