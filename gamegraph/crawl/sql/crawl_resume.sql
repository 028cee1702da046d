WITH new_games AS (
    SELECT white_username, white_result, black_username, black_result, pgn FROM crawl_paths
    EXCEPT
    SELECT white_username, w_result, black_username, b_result, pgn FROM game_rows
), new_names AS (
    SELECT lower(unnest([white_username, black_username])) AS name FROM new_games
    EXCEPT
    SELECT lower(username) FROM players
)
SELECT 'game' AS kind, white_username, black_username, pgn FROM new_games
UNION ALL BY NAME
SELECT 'profile' AS kind, name, player_id FROM new_names JOIN answered_profiles USING (name)
