WITH snapshots AS (
    SELECT *, row_number() OVER in_time AS n, lead(fetched_at) OVER in_time AS next_at
    FROM (SELECT DISTINCT ON (symbol, fetched_at) * FROM profiles WHERE cardinality(attributes) > 0)
    WINDOW in_time AS (PARTITION BY symbol ORDER BY fetched_at)
), entries AS (
    SELECT *, n - row_number() OVER (PARTITION BY symbol, attribute, value ORDER BY n) AS run
    FROM (SELECT *, unnest(map_keys(attributes)) AS attribute, unnest(map_values(attributes)) AS value FROM snapshots)
)
SELECT symbol, attribute, CAST(row_number() OVER (PARTITION BY symbol, attribute ORDER BY min(n)) AS INTEGER) AS version,
       value, min(fetched_at) AS valid_from, last(next_at ORDER BY n) AS valid_to
FROM entries
GROUP BY symbol, attribute, value, run
