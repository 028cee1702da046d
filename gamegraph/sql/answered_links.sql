-- Each link of each answer.
SELECT fetch_id, entity, entity_key, unnest(links) AS link,
       generate_subscripts(links, 1)::INTEGER AS list_pos,
       list_position(['GM', 'WGM', 'IM', 'WIM', 'FM', 'WFM', 'CM', 'WCM'],
                     CASE entity WHEN 'titled' THEN entity_key END) AS title_rank
FROM standing_answers
