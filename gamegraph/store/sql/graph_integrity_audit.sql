SELECT if(name IN (SELECT lower(username) FROM players), 'case_mismatch', 'no_profile') AS problem,
       name, count(DISTINCT game_seq) AS row_count
FROM game_sides
ANTI JOIN players p ON p.username = name
WHERE name IS NOT NULL
GROUP BY name
UNION ALL
SELECT 'self_play', w_name, count(*) FROM game_rows WHERE w_name = b_name GROUP BY w_name
UNION ALL
SELECT 'repeated_profile', username, count(*)
FROM players
GROUP BY username
HAVING count(username) > 1
UNION ALL
SELECT 'no_games', p.username, count(*)
FROM players p
ANTI JOIN game_sides ON name = lower(p.username)
WHERE p.username IS NOT NULL
GROUP BY p.username
