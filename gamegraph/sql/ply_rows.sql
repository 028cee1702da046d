-- The move text cut into comments and words; a ply is a word that starts with a letter.
WITH tokenized AS (
    SELECT game_seq,
           regexp_extract_all(regexp_extract(pgn, '(?s)(?:^|\n)\r?\n(.*)', 1),
                              '\{[^}]*\}?|[^ \t\r\n{]+') AS tokens
    FROM games
), listed AS (
    SELECT game_seq, generate_subscripts(tokens, 1) AS position, unnest(tokens) AS token,
           regexp_extract(unnest(tokens[2:]), '^\{\[%clk\s*(\d+):(\d\d):(\d\d(?:\.\d)?)\]\}$',
                          ['h', 'm', 's']) AS clock
    FROM tokenized
)
SELECT game_seq, row_number() OVER (PARTITION BY game_seq ORDER BY position)::INTEGER AS ply,
       CASE ply % 2 WHEN 1 THEN 'white' ELSE 'black' END AS side, token AS move,
       try_cast(clock.h AS DOUBLE) * 3600 + try_cast(clock.m AS DOUBLE) * 60
           + try_cast(clock.s AS DOUBLE) AS clock_seconds
FROM listed
WHERE regexp_matches(token, '^[A-Za-z]')
