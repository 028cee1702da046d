SELECT game_seq, w_name AS src, w_result, b_name AS dst, b_result, family AS eco,
       regexp_extract(pgn, '1\. .*(1-0|0-1|1/2-1/2)', 1) AS final_result, pgn
FROM game_rows
