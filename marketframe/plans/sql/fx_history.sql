SELECT *
FROM {{usable_rates}}
WHERE base = 'USD' AND quote = 'EUR' AND date >= DATE '2000-01-01' AND date < DATE '2010-12-31'
