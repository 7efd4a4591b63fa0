SELECT symbol, date,
       max(value) FILTER (kind = 'dividend') AS dividend, max(value) FILTER (kind = 'split') AS split
FROM {{current_events}}
WHERE kind IN ('dividend', 'split') AND value IS NOT NULL
GROUP BY symbol, date
