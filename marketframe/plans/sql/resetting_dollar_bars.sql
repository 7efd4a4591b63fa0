WITH RECURSIVE kept AS MATERIALIZED (
    SELECT *, sum(quote_qty) OVER (PARTITION BY symbol ORDER BY trade_id) - quote_qty AS value_before
    FROM {{valid_trades}}
), starts AS (
    SELECT symbol, CAST(0 AS BIGINT) AS bar_id, min(trade_id) AS first_id, min(value_before) AS base
    FROM kept
    GROUP BY symbol
    UNION ALL
    SELECT symbol, bar_id + 1, min(trade_id), min(value_before)
    FROM starts JOIN kept USING (symbol)
    WHERE value_before >= base + 50000
    GROUP BY symbol, bar_id
)
SELECT kept.symbol, bar_id, sum(quote_qty) >= 50000 AS complete, arg_max(ts, trade_id) AS ts,
       arg_min(price, trade_id) AS open, max(price) AS high, min(price) AS low,
       arg_max(price, trade_id) AS close,
       sum(CAST(price AS DOUBLE) * qty) / nullif(sum(qty), 0) AS vwap,
       CAST(sum(qty) AS DECIMAL(28, 8)) AS vol, count(*) AS cnt
FROM kept ASOF JOIN starts ON kept.symbol = starts.symbol AND kept.trade_id >= starts.first_id
GROUP BY kept.symbol, bar_id
