SELECT symbol, trade_date, count(*) AS n_trades,
       count(*) FILTER (junk[1]) AS junk_price, count(*) FILTER (junk[2]) AS junk_qty,
       count(*) FILTER (junk[3]) AS junk_quote_qty, count(*) FILTER (is_unusable) AS n_unusable,
       NOT bool_or(has_junk) AS published,
       if(published, count(*), 0) AS n_stored,
       CAST(if(published, coalesce(sum(TRY_CAST(quote_qty AS DECIMAL(18, 8))), 0), 0) AS DECIMAL(28, 8)) AS stored_value
FROM {{checked_trades}}
GROUP BY symbol, trade_date
