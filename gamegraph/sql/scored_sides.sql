-- Each scored row once per side.
SELECT *, 'white' AS side, w_name AS name, b_name AS opponent, w_points AS points FROM scored_rows
UNION ALL
SELECT *, 'black', b_name, w_name, 1 - w_points FROM scored_rows
