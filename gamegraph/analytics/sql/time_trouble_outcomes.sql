SELECT tags['TimeControl'] AS time_control, lowest < 10 AS in_trouble, count(*) AS sides,
       count(*) FILTER (result = 'win') AS wins, count(*) FILTER (result = 'timeout') AS timeouts,
       avg(latest) AS mean_last_clock
FROM (
    SELECT game_seq, side, min(clock_seconds) AS lowest, arg_max(clock_seconds, ply) AS latest
    FROM ply_rows
    WHERE clock_seconds IS NOT NULL
    GROUP BY ALL
)
JOIN game_sides USING (game_seq, side)
LEFT JOIN game_headers USING (game_seq)
WHERE result IS NOT NULL
GROUP BY ALL
