WITH dividends AS (
    SELECT symbol, last_day(date) AS month, sum(dividend) AS paid FROM {{corporate_actions}} GROUP BY ALL
), rates AS (
    SELECT symbol, last_day(date) AS month, arg_max(usd_eur, date) AS usd_eur FROM {{prices_in_eur}} GROUP BY ALL
), months AS (
    SELECT * FROM {{real_monthly_returns}}
)
SELECT m.symbol, m.date, m.close, m.simple_rtn, m.real_rtn, v.rv, coalesce(d.paid, 0) AS dividends, r.usd_eur,
       e.period_end, e.reported_eps, s.revenue, s.net_income, n.simple_rtn AS next_rtn
FROM months m
LEFT JOIN months n ON n.symbol = m.symbol AND n.date = last_day(m.date + 1)
LEFT JOIN {{annualized_realized_volatility}} v ON v.symbol = m.symbol AND v.date = m.date
LEFT JOIN dividends d ON d.symbol = m.symbol AND d.month = m.date
LEFT JOIN rates r ON r.symbol = m.symbol AND r.month = m.date
LEFT JOIN {{quarterly_earnings}} e ON e.symbol = m.symbol AND e.period_end <= m.date AND e.reported_date <= m.date
LEFT JOIN {{financial_statements}} s ON s.symbol = m.symbol AND s.freq = 'quarterly' AND s.period_end = e.period_end
QUALIFY row_number() OVER (PARTITION BY m.symbol, m.date ORDER BY e.period_end DESC) = 1
