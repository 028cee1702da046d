SELECT game_seq, tags['Event'] AS event,
       CASE WHEN regexp_full_match(start, '\d{4}\.\d\d\.\d\d \d\d:\d\d:\d\d')
            THEN try_strptime(start, '%Y.%m.%d %H:%M:%S') END AS started_at,
       white_rating, black_rating,
       CASE WHEN timed THEN control[1]::INTEGER END AS base_seconds,
       CASE WHEN timed THEN coalesce(control[2]::INTEGER, 0) END AS increment_seconds,
       tags['Termination'] AS termination, tags['Link'] AS link, coalesce(last_ply, 0) AS plies
FROM games
LEFT JOIN (
    SELECT *, tags['UTCDate'] || ' ' || tags['UTCTime'] AS start,
           regexp_full_match(tags['TimeControl'], '\d{1,6}(\+\d{1,6})?') AS timed,
           string_split(tags['TimeControl'], '+') AS control
    FROM game_headers
) USING (game_seq)
LEFT JOIN (SELECT game_seq, max(ply) AS last_ply FROM ply_rows GROUP BY ALL) USING (game_seq)
