SELECT asset_id, row_number() OVER (ORDER BY exact_cap DESC NULLS LAST, asset_id) AS rank,
       symbol, name, price, CAST(exact_cap AS DOUBLE) AS market_cap, vol_24h, change_24h
FROM {{coin_figures}}
WHERE currency = 'eur' AND listed
