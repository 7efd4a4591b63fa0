WITH neighbors AS (
    SELECT series_id, cpi, lag(cpi) OVER by_date AS earlier, lead(cpi) OVER by_date AS later
    FROM {{monthly_index}}
    WHERE cpi IS NOT NULL
    WINDOW by_date AS (PARTITION BY series_id ORDER BY date)
), estimates AS (
    SELECT series_id, unnest(['ffill', 'bfill', 'interpolate']) AS method,
           unnest([earlier, later, (earlier + later) / 2]) - cpi AS miss
    FROM neighbors
    WHERE earlier IS NOT NULL AND later IS NOT NULL
)
SELECT series_id, method, count(*) AS n_tested, avg(abs(miss)) AS mae, sqrt(avg(miss * miss)) AS rmse
FROM estimates
GROUP BY series_id, method
