-- The games table, flat, with player names, the opening family and times in UTC.
SELECT game_seq, eco, pgn,
       white.username AS white_username, white.result AS w_result, lower(white.username) AS w_name,
       black.username AS black_username, black.result AS b_result, lower(black.username) AS b_name,
       regexp_extract(string_split(eco, '/')[-1], '^[^0-9]*') AS family,
       ended_at AT TIME ZONE 'UTC' AS ended_at, landed_at AT TIME ZONE 'UTC' AS landed_at
FROM games
