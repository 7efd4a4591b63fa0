WITH bodies AS (
    SELECT payload_id, fetched_at,
           list_transform(regexp_split_to_array(body, '\r?\n'), lambda line: split(line, ',')) AS lines
    FROM payloads
    WHERE dataset = 'wide_prices' AND starts_with(body, 'Price,')
), days AS (
    SELECT payload_id, fetched_at, lines[1][2:] AS fields, lines[2][2:] AS symbols,
           unnest(lines[3:]) AS line, generate_subscripts(lines[3:], 1) AS n
    FROM bodies
), cells AS (
    SELECT payload_id, fetched_at, n, TRY_CAST(regexp_extract(line[1], '^\d{4}-\d\d-\d\d$') AS DATE) AS date,
           unnest(fields) AS field, unnest(symbols) AS symbol, TRY_CAST(unnest(line[2:]) AS DOUBLE) AS value
    FROM days
)
SELECT symbol, date,
       max(value) FILTER (field = 'Open') AS open, max(value) FILTER (field = 'High') AS high,
       max(value) FILTER (field = 'Low') AS low, max(value) FILTER (field = 'Close') AS close,
       CAST(max(value) FILTER (field = 'Volume') AS BIGINT) AS volume
FROM cells
WHERE symbol <> '' AND date IS NOT NULL AND isfinite(value)
  AND field IN ('Open', 'High', 'Low', 'Close', 'Volume')
GROUP BY symbol, date, fetched_at, payload_id, n
QUALIFY row_number() OVER (PARTITION BY symbol, date ORDER BY fetched_at DESC, payload_id DESC, n DESC) = 1
