SELECT entity_key AS player, list_pos, link AS tournament_url
FROM answered_links
WHERE entity = 'player_tournaments'
