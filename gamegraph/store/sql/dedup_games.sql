SELECT min(game_seq) AS game_seq, white_username, black_username, arg_max(eco, game_seq) AS eco,
       count(*) AS copies, min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at
FROM game_rows
GROUP BY white_username, w_result, black_username, b_result, pgn
