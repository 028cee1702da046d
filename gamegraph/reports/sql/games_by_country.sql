SELECT w_name AS w_player, w.code AS w_country, b_name AS b_player, b.code AS b_country
FROM game_rows
JOIN profile_rows w ON w.username = w_name
JOIN profile_rows b ON b.username = b_name
WHERE w_name <> b_name AND (w.code = 'US' OR b.code = 'ES')
