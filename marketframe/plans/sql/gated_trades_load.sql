WITH tally AS (
    SELECT [count(*) FILTER (junk[1]), count(*) FILTER (junk[2]), count(*) FILTER (junk[3])] AS by_amount,
           count(*) AS n_trades, count(*) FILTER (has_junk) AS n_with_junk
    FROM {{checked_trades}}
)
SELECT unnest(['price', 'qty', 'quote_qty']) AS amount, unnest(by_amount) AS n_junk, n_trades, n_with_junk,
       100 * n_with_junk <= n_trades AS published
FROM tally
