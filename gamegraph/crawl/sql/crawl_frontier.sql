SELECT entity, entity_key, count(fetch_id) AS failed_fetches, max(fetched_at) AS last_tried_at
FROM linked_keys
ANTI JOIN standing_answers USING (entity, entity_key)
LEFT JOIN fetch_documents USING (entity, entity_key)
GROUP BY ALL
