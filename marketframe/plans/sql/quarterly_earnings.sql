WITH elements AS (
    SELECT params['symbol'] AS symbol, fetched_at, payload_id,
           unnest(doc -> '$.quarterlyEarnings[*]') AS report,
           generate_subscripts(doc -> '$.quarterlyEarnings[*]', 1) AS n
    FROM {{json_payloads}}
    WHERE dataset = 'earnings'
), reports AS (
    SELECT *,
           TRY_CAST(regexp_extract(report ->> 'period_end', '^\d{4}-\d\d-\d\d$') AS DATE) AS period_end,
           TRY_CAST(regexp_extract(report ->> 'reported_date', '^\d{4}-\d\d-\d\d$') AS DATE) AS reported_date,
           TRY_CAST(report ->> 'reported_eps' AS DOUBLE) AS reported,
           TRY_CAST(report ->> 'estimated_eps' AS DOUBLE) AS estimated
    FROM elements
)
SELECT symbol, period_end, reported_date,
       CASE WHEN isfinite(reported) THEN reported END AS reported_eps,
       CASE WHEN isfinite(estimated) THEN estimated END AS estimated_eps
FROM reports
WHERE symbol IS NOT NULL AND period_end IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY symbol, period_end ORDER BY fetched_at DESC, payload_id DESC, n DESC) = 1
