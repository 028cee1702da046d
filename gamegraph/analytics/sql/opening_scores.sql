SELECT family, count(*) AS games, count(*) FILTER (w_points = 1) AS white_wins,
       count(*) FILTER (w_points = 0.5) AS draws, count(*) FILTER (w_points = 0) AS black_wins,
       avg(w_points) AS white_score, len(list_distinct(list(w_name) || list(b_name))) AS players
FROM scored_rows
GROUP BY family
