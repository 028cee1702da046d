SELECT DISTINCT s.username, player_id, title, joined
FROM game_sides s
LEFT JOIN latest_profiles p ON p.username = name
WHERE s.username IS NOT NULL
