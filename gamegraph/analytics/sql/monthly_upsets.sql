WITH wins AS (
    SELECT strftime(ended_at, '%Y-%m') AS month, game_seq, name AS winner, opponent AS loser,
           (black_rating - white_rating) * CASE side WHEN 'white' THEN 1 ELSE -1 END AS deficit
    FROM scored_sides
    JOIN first_copies USING (game_seq)
    JOIN game_headers USING (game_seq)
    WHERE points = 1 AND ended_at IS NOT NULL
)
SELECT month,
       row_number() OVER (PARTITION BY month ORDER BY deficit DESC, game_seq)::INTEGER AS place,
       game_seq, winner, loser, deficit
FROM wins
WHERE deficit > 0
QUALIFY place <= 10
