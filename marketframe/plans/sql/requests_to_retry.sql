WITH attempts AS (
    SELECT p.dataset, CAST(to_json(map_from_entries(list_sort(map_entries(params)))) AS VARCHAR) AS request,
           p.fetched_at, payload_id, reason
    FROM payloads p LEFT JOIN {{payload_rejects}} USING (payload_id)
)
SELECT dataset, request, reason, count(*) OVER same AS attempts, fetched_at AS last_attempt,
       max(fetched_at) FILTER (reason IS NULL) OVER same AS last_success
FROM attempts
WINDOW same AS (PARTITION BY dataset, request)
QUALIFY row_number() OVER (same ORDER BY fetched_at DESC, payload_id DESC) = 1 AND reason IS NOT NULL
