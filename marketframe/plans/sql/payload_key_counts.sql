SELECT dataset, json_key, count(*) AS n_payloads, min(fetched_at) AS first_seen, max(fetched_at) AS last_seen
FROM (SELECT dataset, fetched_at, unnest(list_distinct(json_keys(doc))) AS json_key FROM {{json_payloads}})
GROUP BY dataset, json_key
