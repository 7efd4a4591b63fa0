WITH closes AS {{usable_returns}}
SELECT e.symbol, period_end, reported_date, reported_eps - estimated_eps AS surprise,
       CASE WHEN reported_date - b.date <= 7 THEN b.date END AS date_before,
       CASE WHEN a.date - reported_date <= 7 THEN a.date END AS date_after,
       CASE WHEN date_before < date_after THEN a.adj_close / b.adj_close - 1 END AS reaction
FROM {{quarterly_earnings}} e
ASOF LEFT JOIN closes b ON e.symbol = b.symbol AND e.reported_date > b.date
ASOF LEFT JOIN closes a ON e.symbol = a.symbol AND e.reported_date < a.date
WHERE reported_date IS NOT NULL
