SELECT payload_id, dataset, fetched_at,
       CASE
           WHEN body IS NULL OR regexp_full_match(body, '[ \t\r\n]*') THEN 'empty'
           WHEN json_type(doc, '$.Information') = 'VARCHAR' THEN 'notice'
           WHEN json_type(doc) = 'OBJECT' AND list_has_all(['error'], json_keys(doc)) THEN 'no_data'
           WHEN dataset IN ('ipo', 'wide_prices') THEN
               CASE WHEN NOT contains(split_part(body, chr(10), 1), ',') THEN 'malformed' END
           WHEN coalesce(json_type(doc), '') NOT IN ('OBJECT', 'ARRAY') THEN 'malformed'
       END AS reason,
       CASE WHEN reason = 'notice' THEN doc ->> 'Information' END AS message
FROM {{json_payloads}}
WHERE reason IS NOT NULL
