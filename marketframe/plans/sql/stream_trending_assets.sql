WITH windows AS (
    SELECT asset_id, ts, date_trunc('hour', ts) + to_hours(unnest(range(25))) AS window_end
    FROM {{successful_searches}}
), counts AS (
    SELECT window_end, asset_id, count(*) AS searches
    FROM windows
    WHERE ts > window_end - INTERVAL 24 HOUR AND ts <= window_end
    GROUP BY ALL
)
SELECT window_end,
       CAST(row_number() OVER (PARTITION BY window_end ORDER BY searches DESC, asset_id) AS INTEGER) AS rank,
       asset_id, searches
FROM counts
QUALIFY rank <= 7
