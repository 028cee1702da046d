SELECT ended_at::DATE AS day, family, count(*) AS games,
       count(*) FILTER (w_result = 'win') AS white_wins
FROM game_rows
WHERE landed_at <= ended_at + INTERVAL 24 HOUR
GROUP BY ALL
