WITH coins AS (
    SELECT asset_id, coalesce(nullif(lower(trim(sector, ' ')), ''), 'unknown') AS sector,
           coalesce(exact_cap, 0) AS cap, vol_24h
    FROM {{coin_figures}}
    WHERE currency = 'usd' AND listed
)
SELECT sector, count(*) AS n_assets, CAST(sum(cap) AS DOUBLE) AS market_cap,
       market_cap / nullif((SELECT CAST(sum(cap) AS DOUBLE) FROM coins), 0) AS cap_share,
       CAST(sum(vol_24h) AS DECIMAL(28, 8)) AS vol_24h,
       first(asset_id ORDER BY cap DESC, asset_id) AS top_asset_id
FROM coins
GROUP BY sector
