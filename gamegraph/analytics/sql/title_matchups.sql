SELECT nullif(upper(w.title), '') AS w_title, nullif(upper(b.title), '') AS b_title,
       count(*) AS games, count(*) FILTER (w_points = 1) AS white_wins,
       count(*) FILTER (w_points = 0.5) AS draws, count(*) FILTER (w_points = 0) AS black_wins,
       avg(w_points) AS white_score
FROM scored_rows
LEFT JOIN latest_profiles w ON w.username = w_name
LEFT JOIN latest_profiles b ON b.username = b_name
GROUP BY 1, 2
