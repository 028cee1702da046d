-- The tags of each game row, each from the first line that gives it, and the two ratings.
WITH text_lines AS (
    SELECT game_seq, unnest(lines) AS line, generate_subscripts(lines, 1) AS position
    FROM (SELECT game_seq, string_split_regex(pgn, '\r?\n') AS lines FROM games)
), firsts AS (
    SELECT game_seq, regexp_extract(line, '\w+') AS tag,
           arg_min(regexp_extract(line, '"(.*)"', 1), position) AS value
    FROM text_lines
    WHERE regexp_full_match(line, '\[\w+ ".*"\]')
    GROUP BY ALL
)
SELECT game_seq, tags,
       try_cast(regexp_extract(tags['WhiteElo'], '^[0-9]{1,4}$') AS INTEGER) AS white_rating,
       try_cast(regexp_extract(tags['BlackElo'], '^[0-9]{1,4}$') AS INTEGER) AS black_rating
FROM (SELECT game_seq, map_from_entries(list((tag, value))) AS tags FROM firsts GROUP BY ALL)
