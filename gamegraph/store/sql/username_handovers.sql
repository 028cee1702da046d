WITH counted AS (
    SELECT lower(username) AS name, fetched_at AT TIME ZONE 'UTC' AS seen_at,
           max(player_id) AS player_id
    FROM (FROM players UNION ALL BY NAME FROM profile_updates)
    WHERE player_id IS NOT NULL AND username IS NOT NULL
    GROUP BY 1, 2
), takeovers AS (
    SELECT *
    FROM counted
    QUALIFY player_id IS DISTINCT FROM lag(player_id) OVER (PARTITION BY name ORDER BY seen_at)
)
SELECT name, (row_number() OVER in_time)::INTEGER AS holder, player_id,
       seen_at AS held_from, lead(seen_at) OVER in_time AS held_to
FROM takeovers
WINDOW in_time AS (PARTITION BY name ORDER BY seen_at)
QUALIFY count(*) OVER (PARTITION BY name) > 1
