WITH totals AS (
    SELECT *,
           count(*) OVER so_far AS n,
           CAST(floor(sum(qty) OVER so_far) AS BIGINT) AS total_qty,
           CAST(floor(sum(quote_qty) OVER so_far) AS BIGINT) AS total_value
    FROM {{polled_trades}}
    WINDOW so_far AS (PARTITION BY symbol ORDER BY trade_id)
), numbered AS (
    SELECT *,
           unnest(['time', 'tick', 'volume', 'dollar']) AS bar_type,
           unnest([epoch_ms(date_trunc('minute', ts)) // 60000, (n - 1) // 50, total_qty,
                   total_value // 50000]) AS bar_id
    FROM totals
)
SELECT symbol, bar_type, bar_id, arg_max(ts, trade_id) AS ts,
       arg_min(price, trade_id) AS open, max(price) AS high, min(price) AS low,
       arg_max(price, trade_id) AS close,
       sum(CAST(price AS DOUBLE) * qty) / nullif(sum(qty), 0) AS vwap,
       CAST(sum(qty) AS DECIMAL(28, 8)) AS vol, count(*) AS cnt
FROM numbered
GROUP BY symbol, bar_type, bar_id
