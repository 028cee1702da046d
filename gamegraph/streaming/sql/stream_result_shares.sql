SELECT w_result, b_result, count(*) AS count, count(*) / sum(count(*)) OVER () AS percentage,
       w_result || '-' || b_result AS result
FROM delivered_games
WHERE bad_field IS NULL
GROUP BY w_result, b_result
