WITH levels AS (
    SELECT date, cpi, lead(date) OVER (ORDER BY date) AS next_date, lead(cpi) OVER (ORDER BY date) AS next_cpi
    FROM {{monthly_index}}
    WHERE series_id = 'headline' AND cpi > 0
), days AS (
    SELECT symbol, p.date, adj_close,
           cpi + coalesce((next_cpi - cpi) * (p.date - l.date) / (next_date - l.date), 0) AS daily_cpi
    FROM {{current_prices}} p ASOF LEFT JOIN levels l ON p.date >= l.date
)
SELECT *, adj_close * (SELECT arg_max(cpi, date) FROM levels) / daily_cpi AS real_close FROM days
