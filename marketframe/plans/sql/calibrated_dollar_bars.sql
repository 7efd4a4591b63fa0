WITH kept AS {{valid_trades}}, sizes AS (
    SELECT symbol, 50 * count(DISTINCT CAST(ts AS DATE)) AS wanted,
           greatest((CAST(ceil(sum(quote_qty)) AS BIGINT) + wanted - 1) // wanted, 1) AS bar_size
    FROM kept
    GROUP BY symbol
), numbered AS (
    SELECT *, CAST(floor(sum(quote_qty) OVER so_far) AS BIGINT) // bar_size AS bar_id
    FROM kept JOIN sizes USING (symbol)
    WINDOW so_far AS (PARTITION BY symbol ORDER BY trade_id)
)
SELECT symbol, bar_id, bar_size, arg_max(ts, trade_id) AS ts,
       arg_min(price, trade_id) AS open, max(price) AS high, min(price) AS low,
       arg_max(price, trade_id) AS close,
       sum(CAST(price AS DOUBLE) * qty) / nullif(sum(qty), 0) AS vwap,
       CAST(sum(qty) AS DECIMAL(28, 8)) AS vol, count(*) AS cnt
FROM numbered
GROUP BY symbol, bar_id, bar_size
