SELECT game_seq,
       CASE WHEN w_result = 'win' AND b_result = 'win' THEN NULL
            WHEN w_result = 'win' THEN '1-0'
            WHEN b_result = 'win' THEN '0-1'
            ELSE '1/2-1/2'
       END AS by_players,
       tags['Result'] AS by_tag,
       regexp_extract(pgn, '1\. .*(1-0|0-1|1/2-1/2)', 1) AS by_moves
FROM game_rows
LEFT JOIN game_headers USING (game_seq)
WHERE pgn IS NOT NULL AND w_result IS NOT NULL AND b_result IS NOT NULL
  AND (by_players = by_tag AND by_tag = by_moves) IS NOT TRUE
