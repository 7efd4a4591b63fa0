SELECT quote, max(r.date) AS date, arg_max(r.rate, r.date) AS rate, count(*) OVER () AS n_currencies
FROM {{usable_rates}} r
WHERE base = 'USD' AND r.date <= DATE '2024-03-01'
GROUP BY quote
