WITH quotes AS (
    SELECT *, ts > TIMESTAMP '2024-02-29' AS recent,
           row_number() OVER (PARTITION BY asset_id, currency ORDER BY ts, seq) AS n
    FROM {{distinct_quotes}}
    WHERE ts <= TIMESTAMP '2024-03-01'
), figures AS (
    SELECT asset_id, currency, arg_max(price, n) AS price, max(ts) AS last_updated_at,
           arg_max(price, n) FILTER (NOT recent) AS price_before,
           CAST(coalesce(sum(quote_qty) FILTER (recent), 0) AS DECIMAL(28, 8)) AS vol_24h
    FROM quotes
    GROUP BY asset_id, currency
)
SELECT figures.*, assets.asset_id IS NOT NULL AS listed, symbol, name, sector,
       CAST(price AS DECIMAL(38, 8)) * supply AS exact_cap,
       CAST(price AS DOUBLE) / CAST(price_before AS DOUBLE) - 1 AS change_24h
FROM figures LEFT JOIN assets ON assets.asset_id = figures.asset_id
