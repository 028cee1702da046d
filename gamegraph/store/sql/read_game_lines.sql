SELECT line_no, white_username, w_result AS white_result, black_username, b_result AS black_result,
       eco, pgn
FROM delivered_games
WHERE NOT blank
