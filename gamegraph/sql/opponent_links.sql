-- Every two players who have met, in both directions.
SELECT w_name AS name, b_name AS opponent FROM game_rows WHERE w_name <> b_name
UNION
SELECT b_name, w_name FROM game_rows WHERE w_name <> b_name
