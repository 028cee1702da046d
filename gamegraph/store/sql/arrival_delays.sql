SELECT strftime(ended_at, '%Y-%m') AS month, count(*) AS games,
       count(*) FILTER (landed_at <= ended_at + INTERVAL 1 HOUR) AS within_hour,
       count(*) FILTER (landed_at <= ended_at + INTERVAL 1 DAY) AS within_day,
       count(*) FILTER (landed_at <= ended_at + INTERVAL 7 DAY) AS within_week,
       count(*) FILTER (landed_at <= ended_at + INTERVAL 30 DAY) AS within_30_days,
       max(epoch_us(landed_at) - epoch_us(ended_at)) / 3600e6 AS longest_hours
FROM game_rows
WHERE ended_at IS NOT NULL
GROUP BY 1
