WITH RECURSIVE following AS (
    SELECT game_seq, NULL::VARCHAR AS line, 0 AS depth FROM first_copies
    UNION ALL
    SELECT game_seq, concat_ws(' ', line, move), ply
    FROM following
    JOIN ply_rows USING (game_seq)
    WHERE ply = depth + 1
    QUALIFY count(*) OVER (PARTITION BY line, move) >= 5
)
SELECT line, depth, count(*) AS games, count(*) FILTER (w_result = 'win') AS white_wins,
       count(*) FILTER (b_result = 'win') AS black_wins
FROM following
JOIN game_rows USING (game_seq)
WHERE depth > 0
GROUP BY ALL
