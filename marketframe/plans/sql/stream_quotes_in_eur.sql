SELECT seq, asset_id, ts, price,
       CASE WHEN CAST(ts AS DATE) - r.date <= 7 THEN r.rate END AS usd_eur, price * usd_eur AS price_eur
FROM {{distinct_quotes}} q ASOF LEFT JOIN {{usd_eur_rates}} r ON CAST(q.ts AS DATE) >= r.date
WHERE currency = 'usd'
