SELECT symbol, freq, period_end,
       max(value) FILTER (item = 'revenue') AS revenue,
       max(value) FILTER (item = 'cost_of_revenue') AS cost_of_revenue,
       max(value) FILTER (item = 'gross_profit') AS gross_profit,
       max(value) FILTER (item = 'operating_income') AS operating_income,
       max(value) FILTER (item = 'net_income') AS net_income
FROM {{current_fundamentals}}
WHERE freq IN ('annual', 'quarterly')
GROUP BY symbol, freq, period_end
