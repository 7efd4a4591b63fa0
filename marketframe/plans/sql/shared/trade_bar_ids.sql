SELECT *,
       unnest(['tick', 'volume', 'dollar']) AS bar_type,
       unnest([(n - 1) // 50, total_qty, total_value // 50000]) AS bar_id
FROM (
    SELECT *,
           count(*) OVER so_far AS n,
           CAST(floor(sum(qty) OVER so_far) AS BIGINT) AS total_qty,
           CAST(floor(sum(quote_qty) OVER so_far) AS BIGINT) AS total_value
    FROM {{valid_trades}}
    WINDOW so_far AS (PARTITION BY symbol ORDER BY trade_id)
)
