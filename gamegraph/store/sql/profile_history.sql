WITH counted AS (
    SELECT player_id, username, title, status, country, fetched_at AT TIME ZONE 'UTC' AS seen_at
    FROM profile_updates
    WHERE player_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY player_id, fetched_at ORDER BY update_seq DESC) = 1
), islands AS (
    SELECT *, row_number() OVER (PARTITION BY player_id ORDER BY seen_at) - row_number()
              OVER (PARTITION BY player_id, username, title, status, country ORDER BY seen_at)
              AS run
    FROM counted
)
SELECT player_id, (row_number() OVER in_time)::INTEGER AS version, username, title, status, country,
       min(seen_at) AS valid_from, lead(min(seen_at)) OVER in_time AS valid_to, count(*) AS fetches
FROM islands
GROUP BY player_id, username, title, status, country, run
WINDOW in_time AS (PARTITION BY player_id ORDER BY min(seen_at))
