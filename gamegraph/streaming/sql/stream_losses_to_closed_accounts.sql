SELECT DISTINCT game_seq, update_seq, name AS winner, opponent AS loser, ended_at,
       u.fetched_at AT TIME ZONE 'UTC' AS fetched_at
FROM scored_sides
JOIN profile_updates u ON u.username = name
WHERE points = 1 AND status = 'closed:fair_play'
  AND (u.fetched_at AT TIME ZONE 'UTC') BETWEEN ended_at AND ended_at + INTERVAL 30 DAY
