SELECT p.*, CASE WHEN p.date - r.date <= 7 THEN r.rate END AS usd_eur
FROM {{current_prices}} p ASOF LEFT JOIN {{usd_eur_rates}} r ON p.date >= r.date
