SELECT CASE grouping(w.code, b.code) WHEN 0 THEN 'pair' WHEN 1 THEN 'white' WHEN 2 THEN 'black'
            ELSE 'all' END AS level,
       w.code AS w_country, b.code AS b_country, count(*) AS games,
       count(*) FILTER (w_result = 'win') AS white_wins,
       count(*) FILTER (b_result = 'win') AS black_wins
FROM game_rows
JOIN latest_profiles w ON w.username = w_name
JOIN latest_profiles b ON b.username = b_name
WHERE w_name <> b_name
GROUP BY CUBE (w.code, b.code)
HAVING count(*) > 0
