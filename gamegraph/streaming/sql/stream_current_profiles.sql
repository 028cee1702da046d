SELECT player_id, username, title, status, country, followers, is_streamer,
       joined AT TIME ZONE 'UTC' AS joined, fetched_at AT TIME ZONE 'UTC' AS fetched_at, update_seq,
       max(followers) OVER (PARTITION BY player_id) AS max_followers
FROM profile_updates
WHERE player_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY player_id ORDER BY fetched_at DESC, update_seq DESC) = 1
