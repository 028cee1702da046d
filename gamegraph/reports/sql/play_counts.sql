SELECT b_name AS id, count(*) AS in_degree, NULL::BIGINT AS out_degree FROM game_rows GROUP BY 1
UNION ALL
SELECT w_name, NULL, count(*) FROM game_rows GROUP BY 1
