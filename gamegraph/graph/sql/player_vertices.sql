SELECT lower(username) AS id, player_id, title, status, code AS country, followers, is_streamer,
       joined, count(*) OVER (PARTITION BY id) AS profile_rows
FROM profile_rows
WHERE username IS NOT NULL
QUALIFY profile_seq = max(profile_seq) OVER (PARTITION BY id)
