WITH candles AS (
    SELECT params['id'] AS asset_id, params['vs_currency'] AS currency, fetched_at, payload_id,
           unnest(doc -> '$[*]') AS candle, generate_subscripts(doc -> '$[*]', 1) AS n
    FROM {{json_payloads}}
    WHERE dataset = 'candles'
)
SELECT asset_id, currency, try(make_timestamp(CAST(candle ->> 0 AS BIGINT) * 1000)) AS ts,
       TRY_CAST(candle ->> 1 AS DOUBLE) AS open, TRY_CAST(candle ->> 2 AS DOUBLE) AS high,
       TRY_CAST(candle ->> 3 AS DOUBLE) AS low, TRY_CAST(candle ->> 4 AS DOUBLE) AS close
FROM candles
WHERE asset_id IS NOT NULL AND currency IS NOT NULL AND json_array_length(candle) = 5
  AND ts > TIMESTAMP '2024-02-16' AND ts <= TIMESTAMP '2024-03-01'
QUALIFY row_number() OVER (
    PARTITION BY asset_id, currency, ts ORDER BY fetched_at DESC, payload_id DESC, n DESC) = 1
