SELECT asset_id, currency, price, last_updated_at AS ts
FROM {{coin_figures}}
WHERE currency IN ('usd', 'eur')
