SELECT name AS player_a, opponent AS player_b, count(*) AS games,
       count(*) FILTER (side = 'white') AS a_white_games, count(*) FILTER (points = 1) AS a_wins,
       count(*) FILTER (points = 0.5) AS draws, count(*) FILTER (points = 0) AS b_wins,
       min(ended_at) AS first_ended_at, max(ended_at) AS last_ended_at
FROM scored_sides
WHERE name < opponent
GROUP BY ALL
