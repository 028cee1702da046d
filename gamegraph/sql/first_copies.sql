-- The first row of each game.
SELECT min(game_seq) AS game_seq
FROM game_rows
GROUP BY white_username, w_result, black_username, b_result, pgn
