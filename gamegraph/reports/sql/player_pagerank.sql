WITH RECURSIVE vertices AS (
    SELECT DISTINCT username AS id FROM players WHERE username IS NOT NULL
), edges AS (
    SELECT w_name, b_name, count(*) OVER (PARTITION BY w_name) AS out_degree
    FROM game_rows
    WHERE w_name IN (SELECT id FROM vertices) AND b_name IN (SELECT id FROM vertices)
), gains AS (
    SELECT id, 0.15::DOUBLE AS gain FROM vertices
    UNION ALL
    SELECT b_name, 0.85 * sum(gain / out_degree)
    FROM gains
    JOIN edges ON w_name = id
    WHERE gain - 0.05 > 1e-12
    GROUP BY b_name
), ranks AS (
    SELECT id, sum(gain) / avg(sum(gain)) OVER () AS pagerank FROM gains GROUP BY id
)
SELECT DISTINCT player_id, id, title, status, code AS country, followers, is_streamer, joined,
       pagerank
FROM profile_rows
JOIN ranks ON id = username
