SELECT name, title, code AS country, white_games, black_games, count(*) FILTER (points = 1) AS wins,
       count(*) FILTER (points = 0.5) AS draws, count(*) FILTER (points = 0) AS losses,
       avg(points) AS score
FROM (
    SELECT name, count(*) FILTER (side = 'white') AS white_games,
           count(*) FILTER (side = 'black') AS black_games
    FROM game_sides
    WHERE name IS NOT NULL
    GROUP BY name
)
LEFT JOIN scored_sides USING (name)
LEFT JOIN latest_profiles ON username = name
GROUP BY ALL
