SELECT name, side,
       row_number() OVER (PARTITION BY name, side ORDER BY count(*) DESC, family)::INTEGER AS place,
       family, count(*) AS games, count(*) / sum(count(*)) OVER (PARTITION BY name, side) AS share,
       count(*) FILTER (result = 'win') AS wins
FROM game_sides
WHERE name IS NOT NULL AND family <> ''
GROUP BY name, side, family
QUALIFY place <= 3
