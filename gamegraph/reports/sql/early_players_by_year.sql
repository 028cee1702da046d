SELECT year(joined)::INTEGER AS date, count(DISTINCT (username, joined)) AS count
FROM profile_rows
WHERE joined < TIMESTAMP '2015-09-12'
  AND username IN (SELECT w_name FROM game_rows JOIN players ON username = b_name)
GROUP BY 1
