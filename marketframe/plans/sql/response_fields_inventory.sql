WITH RECURSIVE nodes AS (
    SELECT payload_id, dataset, fetched_at, '$' AS path, doc AS node
    FROM {{json_payloads}}
    WHERE json_type(doc) IN ('OBJECT', 'ARRAY')
    UNION ALL
    SELECT payload_id, dataset, fetched_at,
           path || CASE WHEN name IS NULL THEN '[]' WHEN regexp_matches(name, '^[0-9]') THEN '.*' ELSE '.' || name END,
           child
    FROM (
        SELECT payload_id, dataset, fetched_at, path, unnest(names) AS name, unnest(children) AS child,
               unnest(CASE WHEN list_unique(names) < len(names)
                   THEN list_transform(names, lambda name, n: list_contains(names[n + 1:], name)) END) AS is_replaced
        FROM (
            SELECT *, json_keys(node) AS names,
                   if(json_type(node) = 'OBJECT', json_extract(node, '$.*'), json_extract(node, '$[*]')) AS children
            FROM nodes
            WHERE json_type(node) IN ('OBJECT', 'ARRAY')
        )
    )
    WHERE is_replaced IS NOT TRUE
), typed AS (
    SELECT *, CASE coalesce(json_type(node), 'NULL')
        WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' WHEN 'VARCHAR' THEN 'string'
        WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null' ELSE 'number' END AS json_type
    FROM nodes
)
SELECT dataset, path, json_type, count(*) AS n_values, count(DISTINCT payload_id) AS n_payloads,
       min(fetched_at) AS first_seen, max(fetched_at) AS last_seen,
       count(*) FILTER (json_type <> 'null') OVER (PARTITION BY dataset, path) > 1 AS mixed
FROM typed
GROUP BY dataset, path, json_type
