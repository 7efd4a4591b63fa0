SELECT series_id, last_day(c.date) AS date, CASE WHEN isfinite(value) THEN value END AS cpi
FROM cpi c
WHERE period_type = 'monthly' AND year BETWEEN 2010 AND 2021
QUALIFY row_number() OVER (
    PARTITION BY series_id, last_day(c.date) ORDER BY fetched_at DESC, c.date DESC) = 1
