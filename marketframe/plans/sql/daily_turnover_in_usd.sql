WITH quotes AS (
    SELECT asset_id, CAST(ts AS DATE) AS date, upper(currency) AS currency, quote_qty
    FROM {{distinct_quotes}}
    WHERE quote_qty IS NOT NULL
), rated AS (
    SELECT q.*, CASE WHEN currency = 'USD' THEN 1 WHEN q.date - r.date <= 7 THEN r.rate END AS rate
    FROM quotes q
    ASOF LEFT JOIN (FROM {{usable_rates}} WHERE base = 'USD') r ON q.currency = r.quote AND q.date >= r.date
)
SELECT asset_id, date, count(*) AS n_quotes, count(*) - count(rate) AS n_unconverted,
       coalesce(sum(quote_qty / rate), 0) AS turnover_usd
FROM rated
GROUP BY asset_id, date
