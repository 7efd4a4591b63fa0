WITH months AS (
    SELECT series_id, last_day(c.date) AS date, CASE WHEN isfinite(value) THEN value END AS cpi
    FROM cpi c
    WHERE period_type = 'monthly' AND year BETWEEN 2016 AND 2020
    QUALIFY row_number() OVER (
        PARTITION BY series_id, last_day(c.date) ORDER BY fetched_at DESC, c.date DESC) = 1
), drawn AS (
    SELECT *, row_number() OVER (
        PARTITION BY series_id ORDER BY md5(concat_ws('|', 42, series_id, date))) <= 5 AS blanked
    FROM months
), numbered AS (
    SELECT *, CASE WHEN NOT blanked THEN cpi END AS cpi_missing,
           row_number() OVER (PARTITION BY series_id ORDER BY date) AS n
    FROM drawn
), neighbors AS (
    SELECT *,
           arg_max(cpi_missing, n) OVER so_far AS method_ffill,
           arg_min(cpi_missing, n) OVER ahead AS method_bfill,
           max(n) FILTER (cpi_missing IS NOT NULL) OVER so_far AS n_before,
           min(n) FILTER (cpi_missing IS NOT NULL) OVER ahead AS n_after
    FROM numbered
    WINDOW so_far AS (PARTITION BY series_id ORDER BY n), ahead AS (PARTITION BY series_id ORDER BY n DESC)
)
SELECT series_id, date, cpi, blanked, cpi_missing, method_bfill, method_ffill,
       coalesce(
           method_ffill + (method_bfill - method_ffill) * (n - n_before) / nullif(n_after - n_before, 0),
           method_ffill) AS method_interpolate
FROM neighbors
