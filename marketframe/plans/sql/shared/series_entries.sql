WITH series AS (
    SELECT *, doc -> (
        '$."Series (' || CASE WHEN dataset LIKE '%daily' THEN 'daily' ELSE params['interval'] END || ')"'
    ) AS series
    FROM {{json_payloads}}
    WHERE params['symbol'] IS NOT NULL
), entries AS (
    SELECT payload_id, dataset, params, fetched_at, entry.key AS label,
           TRY_CAST(entry.value ->> 'open' AS DOUBLE) AS open,
           TRY_CAST(entry.value ->> 'high' AS DOUBLE) AS high,
           TRY_CAST(entry.value ->> 'low' AS DOUBLE) AS low,
           TRY_CAST(entry.value ->> 'close' AS DOUBLE) AS close,
           TRY_CAST(entry.value ->> 'volume' AS DOUBLE) AS volume
    FROM (
        SELECT payload_id, dataset, params, fetched_at,
               unnest(map_entries(CAST(series AS MAP(VARCHAR, JSON)))) AS entry
        FROM series
        WHERE json_type(series) = 'OBJECT'
    )
)
SELECT payload_id, dataset, fetched_at,
       params['symbol'] AS symbol, params['market'] AS market, params['interval'] AS bar_interval,
       CASE WHEN regexp_full_match(label, '\d{4}-\d\d-\d\d') THEN TRY_CAST(label AS DATE) END AS date,
       CASE WHEN regexp_full_match(label, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d')
            THEN TRY_CAST(label AS TIMESTAMP) END AS ts,
       CASE WHEN isfinite(open) THEN open END AS open,
       CASE WHEN isfinite(high) THEN high END AS high,
       CASE WHEN isfinite(low) THEN low END AS low,
       CASE WHEN isfinite(close) THEN close END AS close,
       CASE WHEN isfinite(volume) THEN volume END AS volume
FROM entries
