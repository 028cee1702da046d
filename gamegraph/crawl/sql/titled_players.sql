SELECT fetch_id, list_pos, entity_key AS title, link AS username
FROM answered_links
WHERE title_rank IS NOT NULL
