SELECT DISTINCT symbol, trade_id, make_timestamp(time_ms * 1000) AS ts,
       CAST(price AS DECIMAL(18, 8)) AS price,
       CAST(qty AS DECIMAL(18, 8)) AS qty,
       CAST(quote_qty AS DECIMAL(18, 8)) AS quote_qty
FROM trades t
WHERE regexp_full_match(t.price, '[0-9]{1,10}([.][0-9]{1,8})?')
  AND regexp_full_match(t.qty, '[0-9]{1,10}([.][0-9]{1,8})?')
  AND regexp_full_match(t.quote_qty, '[0-9]{1,10}([.][0-9]{1,8})?')
