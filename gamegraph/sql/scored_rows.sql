-- Game rows with two different players and a proper outcome.
SELECT *, (CASE 'win' WHEN w_result THEN 1 WHEN b_result THEN 0 ELSE 0.5 END)::DOUBLE AS w_points
FROM game_rows
WHERE w_name <> b_name AND w_result IS NOT NULL AND b_result IS NOT NULL
  AND NOT (w_result = 'win' AND b_result = 'win')
