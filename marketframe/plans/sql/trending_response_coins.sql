WITH coins AS (
    SELECT payload_id, fetched_at,
           unnest(doc -> '$.coins[*]') AS coin, generate_subscripts(doc -> '$.coins[*]', 1) AS n
    FROM {{json_payloads}}
    WHERE dataset = 'trending'
)
SELECT payload_id, CAST(n AS INTEGER) AS position, fetched_at,
       coin ->> '$.item.id' AS asset_id, coin ->> '$.item.name' AS name, coin ->> '$.item.symbol' AS symbol,
       TRY_CAST(coin ->> '$.item.market_cap_rank' AS INTEGER) AS market_cap_rank
FROM coins
WHERE json_type(coin, '$.item') = 'OBJECT'
