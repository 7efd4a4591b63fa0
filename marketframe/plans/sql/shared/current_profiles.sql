SELECT *
FROM profiles
WHERE cardinality(attributes) > 0
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY fetched_at DESC) = 1
