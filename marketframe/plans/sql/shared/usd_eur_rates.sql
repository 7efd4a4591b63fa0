SELECT date, rate FROM {{usable_rates}} WHERE base = 'USD' AND quote = 'EUR'
