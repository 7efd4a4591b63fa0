SELECT symbol,
       count(*) FILTER (abs(p.close - r.close) <= 0.001 * abs(p.close)) AS matching,
       count(*) FILTER (abs(p.close - r.close) > 0.001 * abs(p.close)) AS differing,
       count(*) FILTER (r.close IS NULL) AS only_prices,
       count(*) FILTER (p.close IS NULL) AS only_payloads
FROM (FROM {{current_prices}} WHERE close IS NOT NULL) p
FULL JOIN (FROM {{daily_stock_bars}} WHERE close IS NOT NULL) r USING (symbol, date)
GROUP BY symbol
