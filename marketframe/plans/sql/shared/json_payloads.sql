SELECT *, CAST(CASE WHEN json_valid(body) THEN body END AS JSON) AS doc FROM payloads
