WITH interest AS (
    SELECT asset_id, date_trunc('hour', ts) AS hour_start, count(*) AS searches
    FROM {{successful_searches}}
    GROUP BY ALL
), market AS (
    SELECT asset_id, date_trunc('hour', ts) AS hour_start,
           last(price ORDER BY ts, seq) AS close, sum(quote_qty) AS turnover
    FROM {{distinct_quotes}}
    WHERE currency = 'usd'
    GROUP BY ALL
), hours AS (
    FROM interest FULL JOIN market USING (asset_id, hour_start)
)
SELECT h.asset_id, h.hour_start, coalesce(searches, 0) AS searches, h.close,
       CAST(coalesce(h.turnover, 0) AS DECIMAL(28, 8)) AS turnover,
       CAST(h.close AS DOUBLE) / CAST(earlier.close AS DOUBLE) - 1 AS rtn
FROM hours h
LEFT JOIN market earlier
    ON earlier.asset_id = h.asset_id AND earlier.hour_start = h.hour_start - INTERVAL 1 HOUR
