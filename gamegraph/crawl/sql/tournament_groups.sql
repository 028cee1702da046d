SELECT t.entity_key AS tournament_url, r.list_pos AS round_pos, r.link AS round_url,
       g.list_pos AS group_pos, g.link AS group_url,
       json_array_length(answer.doc, '$.games')::INTEGER AS games
FROM standing_answers t
LEFT JOIN answered_links r ON r.fetch_id = t.fetch_id
LEFT JOIN answered_links g ON g.entity = 'round' AND g.entity_key = r.link
LEFT JOIN standing_answers answer ON answer.entity = 'group' AND answer.entity_key = g.link
WHERE t.entity = 'tournament'
