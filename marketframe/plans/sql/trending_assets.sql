WITH counts AS (
    SELECT asset_id, count(*) AS searches
    FROM {{successful_searches}}
    WHERE ts > TIMESTAMP '2024-02-29' AND ts <= TIMESTAMP '2024-03-01'
    GROUP BY asset_id
)
SELECT CAST(row_number() OVER (ORDER BY searches DESC, asset_id) AS INTEGER) AS rank,
       asset_id, symbol, name, searches
FROM counts LEFT JOIN assets USING (asset_id)
QUALIFY rank <= 7
