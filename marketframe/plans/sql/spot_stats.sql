SELECT asset_id, price, CAST(exact_cap AS DOUBLE) AS market_cap, vol_24h, change_24h, last_updated_at
FROM {{coin_figures}}
WHERE currency = 'usd'
