SELECT quote, date, r.rate / eur.rate AS rate
FROM {{usable_rates}} r JOIN {{usd_eur_rates}} eur USING (date)
WHERE base = 'USD' AND quote NOT IN ('EUR', 'USD')
UNION ALL
SELECT 'USD', date, 1 / rate FROM {{usd_eur_rates}}
