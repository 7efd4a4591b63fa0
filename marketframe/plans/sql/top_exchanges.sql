SELECT exchange_id,
       CAST(row_number() OVER (ORDER BY volume DESC NULLS LAST, exchange_id) AS INTEGER) AS rank,
       name, volume
FROM (SELECT exchange_id, name, CASE WHEN isfinite(volume) THEN volume END AS volume FROM exchanges)
QUALIFY rank <= 250
