SELECT (floor((white_rating - black_rating) / 50) * 50)::INTEGER AS gap_from, count(*) AS games,
       count(*) FILTER (w_points = 1) AS white_wins, count(*) FILTER (w_points = 0.5) AS draws,
       count(*) FILTER (w_points = 0) AS black_wins, avg(w_points) AS white_score,
       avg(1 / (1 + pow(10, (black_rating - white_rating) / 400))) AS expected_score
FROM scored_rows
JOIN game_headers USING (game_seq)
WHERE white_rating IS NOT NULL AND black_rating IS NOT NULL
GROUP BY 1
