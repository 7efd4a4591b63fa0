WITH bars AS (
    SELECT symbol, bar_type, bar_id, CAST(nullif(close, 0) AS DOUBLE) AS close FROM {{threshold_bars}}
    UNION ALL
    SELECT symbol, 'time', epoch_ms(bar_start), CAST(nullif(close, 0) AS DOUBLE) FROM {{time_bars}}
), moves AS (
    SELECT *, ln(close / lag(close) OVER (PARTITION BY symbol, bar_type ORDER BY bar_id)) AS rtn
    FROM bars
), centered AS (
    SELECT *, rtn - avg(rtn) OVER (PARTITION BY symbol, bar_type) AS deviation FROM moves
)
SELECT symbol, bar_type, count(*) AS n_bars, count(rtn) AS n_returns, stddev_samp(rtn) AS sd,
       CASE WHEN sd > 0 THEN avg(pow(deviation, 4)) / pow(avg(pow(deviation, 2)), 2) END AS kurtosis
FROM centered
GROUP BY symbol, bar_type
