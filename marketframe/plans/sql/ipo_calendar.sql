WITH lines AS (
    SELECT payload_id, fetched_at, unnest(regexp_split_to_array(body, '\r?\n')) AS line,
           generate_subscripts(regexp_split_to_array(body, '\r?\n'), 1) AS n
    FROM payloads
    WHERE dataset = 'ipo'
), records AS (
    SELECT *, list_transform(
        regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
        lambda cell: nullif(
            CASE WHEN cell LIKE '"%"' THEN replace(cell[2:-2], '""', '"') ELSE cell END, '')) AS cells
    FROM lines
), labelled AS (
    SELECT *, first_value(cells) OVER (PARTITION BY payload_id ORDER BY n) AS names FROM records
)
SELECT cells[list_position(names, 'symbol')] AS symbol,
       cells[list_position(names, 'name')] AS name,
       TRY_CAST(regexp_extract(cells[list_position(names, 'ipo_date')], '^\d{4}-\d\d-\d\d$') AS DATE) AS ipo_date,
       TRY_CAST(regexp_extract(cells[list_position(names, 'price_low')], '.*\d.*') AS DOUBLE) AS price_low,
       TRY_CAST(regexp_extract(cells[list_position(names, 'price_high')], '.*\d.*') AS DOUBLE) AS price_high,
       cells[list_position(names, 'currency')] AS currency,
       cells[list_position(names, 'exchange')] AS exchange
FROM labelled
WHERE n > 1 AND trim(line, ' ') <> '' AND symbol IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY fetched_at DESC, payload_id DESC, n DESC) = 1
