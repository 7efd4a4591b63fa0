WITH latest AS (
    SELECT *
    FROM cpi
    WHERE period_type = 'monthly' AND year >= 2010
    QUALIFY row_number() OVER (PARTITION BY series_id, date ORDER BY fetched_at DESC) = 1
)
SELECT series_id, CAST(row_number() OVER (PARTITION BY series_id ORDER BY date) AS INTEGER) AS position,
       date, CASE WHEN isfinite(value) THEN value END AS value
FROM latest
QUALIFY position <= 12
