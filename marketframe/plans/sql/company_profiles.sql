SELECT symbol, unnest(map_keys(attributes)) AS attribute, unnest(map_values(attributes)) AS value, fetched_at
FROM {{current_profiles}}
