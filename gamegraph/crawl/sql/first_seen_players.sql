SELECT s.username, game_seq, side, player_id, title, country
FROM game_sides s
LEFT JOIN latest_profiles p ON p.username = name
WHERE s.username IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY s.username ORDER BY game_seq, side = 'black') = 1
