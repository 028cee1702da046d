SELECT w_result, b_result, count(*) AS count, count(*) / sum(count(*)) OVER () AS percentage,
       w_result || '-' || b_result AS result
FROM game_rows
GROUP BY w_result, b_result
