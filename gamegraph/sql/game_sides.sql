-- Each game row once per side.
SELECT *, 'white' AS side, white_username AS username, w_name AS name, w_result AS result
FROM game_rows
UNION ALL
SELECT *, 'black', black_username, b_name, b_result
FROM game_rows
