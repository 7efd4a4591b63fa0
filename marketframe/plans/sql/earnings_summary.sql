SELECT symbol, freq, period_end, revenue, net_income AS earnings
FROM {{financial_statements}}
WHERE revenue IS NOT NULL OR net_income IS NOT NULL
