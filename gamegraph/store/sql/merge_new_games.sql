WITH source AS (
    SELECT *
    FROM delivered_games
    WHERE bad_field IS NULL
    QUALIFY line_no = max(line_no)
        OVER (PARTITION BY white_username, w_result, black_username, b_result, pgn)
), merged AS (
    SELECT game_seq, line_no, white_username, black_username, coalesce(s.eco, t.eco) AS eco,
           CASE WHEN game_seq IS NULL THEN 'inserted'
                WHEN s.eco IS NOT NULL AND s.eco IS DISTINCT FROM t.eco THEN 'updated'
                ELSE 'unchanged'
           END AS action
    FROM game_rows t
    FULL JOIN source s USING (white_username, w_result, black_username, b_result, pgn)
)
SELECT * REPLACE (CASE WHEN action <> 'unchanged' THEN line_no END AS line_no) FROM merged
