SELECT line_no, w_name AS src, w_result, b_name AS dst, b_result, family AS eco, pgn, landed_at
FROM delivered_games
WHERE bad_field IS NULL
