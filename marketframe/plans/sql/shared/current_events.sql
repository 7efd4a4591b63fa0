SELECT symbol, date, kind, CASE WHEN isfinite(value) THEN value END AS value
FROM company_events
QUALIFY row_number() OVER (PARTITION BY symbol, date, kind ORDER BY fetched_at DESC) = 1
