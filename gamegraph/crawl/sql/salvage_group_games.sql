SELECT group_url, list_pos, white_username, white_result, black_username, black_result, eco, pgn,
       (count(*) FILTER (NOT valid) OVER (PARTITION BY fetch_id))::INTEGER AS bad_games
FROM group_entries
WHERE fetch_id IN (
    SELECT max(fetch_id)
    FROM fetch_documents
    WHERE entity = 'group' AND json_type(doc, '$.games') = 'ARRAY'
    GROUP BY entity_key
)
QUALIFY valid AND bad_games > 0
