WITH records AS (
    SELECT params['symbol'] AS symbol, fetched_at, payload_id,
           unnest(doc -> '$[*]') AS trade, generate_subscripts(doc -> '$[*]', 1) AS n
    FROM {{json_payloads}}
    WHERE dataset = 'trades'
)
SELECT symbol, CAST(trade ->> 'id' AS BIGINT) AS trade_id,
       make_timestamp(CAST(trade ->> 'time' AS BIGINT) * 1000) AS ts,
       CAST(trade ->> 'price' AS DECIMAL(18, 8)) AS price,
       CAST(trade ->> 'qty' AS DECIMAL(18, 8)) AS qty,
       CAST(trade ->> 'quoteQty' AS DECIMAL(18, 8)) AS quote_qty
FROM records
WHERE symbol IS NOT NULL
  AND regexp_full_match(json_extract(trade, 'id'), '-?[0-9]+')
  AND regexp_full_match(json_extract(trade, 'time'), '-?[0-9]+')
  AND regexp_full_match(json_extract(trade, 'price'), '"[0-9]{1,10}([.][0-9]{1,8})?"')
  AND regexp_full_match(json_extract(trade, 'qty'), '"[0-9]{1,10}([.][0-9]{1,8})?"')
  AND regexp_full_match(json_extract(trade, 'quoteQty'), '"[0-9]{1,10}([.][0-9]{1,8})?"')
QUALIFY row_number() OVER (PARTITION BY symbol, trade_id ORDER BY fetched_at DESC, payload_id DESC, n DESC) = 1
