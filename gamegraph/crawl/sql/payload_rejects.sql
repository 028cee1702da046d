SELECT fetch_id, entity, entity_key,
       CASE WHEN body IS NULL OR regexp_full_match(body, '[ \t\r\n]*') THEN 'blank'
            WHEN doc IS NULL THEN 'malformed'
            ELSE 'schema'
       END AS reason,
       bool_or(decodes) OVER (PARTITION BY entity, entity_key) AS recovered
FROM decoded_fetches
QUALIFY NOT decodes
