WITH events AS (
    SELECT name, ended_at, result,
           ended_at > lag(ended_at) OVER (PARTITION BY name ORDER BY ended_at)
               + INTERVAL 60 MINUTE AS opens
    FROM game_sides
    WHERE name IS NOT NULL AND landed_at <= ended_at + INTERVAL 24 HOUR
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY name ORDER BY ended_at) AS number
    FROM events
)
SELECT name, min(ended_at) AS first_ended_at, max(ended_at) AS last_ended_at, count(*) AS games,
       count(*) FILTER (result = 'win') AS wins
FROM numbered
GROUP BY name, number
