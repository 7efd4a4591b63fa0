WITH months AS {{monthly_index}}
SELECT m.series_id, m.date, m.cpi,
       m.cpi / nullif(last_month.cpi, 0) - 1 AS monthly_rate,
       m.cpi / nullif(last_year.cpi, 0) - 1 AS yearly_rate
FROM months m
LEFT JOIN months last_month
    ON last_month.series_id = m.series_id AND last_month.date = last_day(m.date - INTERVAL 1 MONTH)
LEFT JOIN months last_year
    ON last_year.series_id = m.series_id AND last_year.date = last_day(m.date - INTERVAL 12 MONTH)
