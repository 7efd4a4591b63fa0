WITH judged AS (
    SELECT *, date_trunc('minute', ts) + INTERVAL 70 SECOND AS closes_at,
           max(ts) OVER (PARTITION BY symbol ORDER BY trade_id) >= closes_at AS is_late,
           max(ts) OVER (PARTITION BY symbol) >= closes_at AS minute_is_closed
    FROM {{valid_trades}}
), totals AS (
    SELECT *,
           count(*) OVER so_far AS n,
           CAST(floor(sum(qty) OVER so_far) AS BIGINT) AS total_qty,
           CAST(floor(sum(quote_qty) OVER so_far) AS BIGINT) AS total_value
    FROM judged
    WHERE NOT is_late
    WINDOW so_far AS (PARTITION BY symbol ORDER BY trade_id)
), numbered AS (
    SELECT *,
           unnest(['time', 'tick', 'volume', 'dollar']) AS bar_type,
           unnest([epoch_ms(date_trunc('minute', ts)) // 60000, (n - 1) // 50, total_qty,
                   total_value // 50000]) AS bar_id
    FROM totals
), members AS (
    SELECT symbol, bar_type, bar_id, trade_id, ts, price, qty,
           if(bar_type = 'time', minute_is_closed, bar_id < max(bar_id) OVER (PARTITION BY symbol, bar_type))
               AS is_closed
    FROM numbered
    UNION ALL
    SELECT symbol, 'late', trade_id, trade_id, ts, price, qty, true FROM judged WHERE is_late
)
SELECT symbol, bar_type, bar_id, arg_max(ts, trade_id) AS ts,
       arg_min(price, trade_id) AS open, max(price) AS high, min(price) AS low,
       arg_max(price, trade_id) AS close,
       sum(CAST(price AS DOUBLE) * qty) / nullif(sum(qty), 0) AS vwap,
       CAST(sum(qty) AS DECIMAL(28, 8)) AS vol, count(*) AS cnt, is_closed
FROM members
GROUP BY symbol, bar_type, bar_id, is_closed
