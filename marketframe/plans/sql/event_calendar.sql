SELECT symbol, kind, date AS next_date, value
FROM {{current_events}}
WHERE date >= DATE '2024-03-01'
QUALIFY row_number() OVER (PARTITION BY symbol, kind ORDER BY date) = 1
