WITH known AS (
    SELECT game_seq, side, update_seq, title, status
    FROM game_sides
    LEFT JOIN profile_updates u
      ON u.username = name AND (u.fetched_at AT TIME ZONE 'UTC') <= ended_at
    QUALIFY row_number()
        OVER (PARTITION BY game_seq, side ORDER BY fetched_at DESC, update_seq DESC) = 1
)
SELECT game_seq, w.update_seq AS w_update_seq, w.title AS w_title, w.status AS w_status,
       b.update_seq AS b_update_seq, b.title AS b_title, b.status AS b_status
FROM known w
JOIN known b USING (game_seq)
WHERE w.side = 'white' AND b.side = 'black'
