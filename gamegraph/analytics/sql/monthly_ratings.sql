WITH observed AS (
    SELECT name, date_trunc('month', ended_at)::TIMESTAMP AS start, count(*) AS seen,
           last(if(side = 'white', white_rating, black_rating)
                ORDER BY ended_at, game_seq, side = 'black') AS latest
    FROM game_sides
    JOIN game_headers USING (game_seq)
    WHERE name IS NOT NULL AND ended_at IS NOT NULL
      AND if(side = 'white', white_rating, black_rating) IS NOT NULL
    GROUP BY ALL
), calendar AS (
    SELECT name, unnest(generate_series(min(start), max(start), INTERVAL 1 MONTH)) AS due
    FROM observed
    GROUP BY name
)
SELECT c.name, strftime(due, '%Y-%m') AS month, latest AS rating,
       if(start = due, seen, 0) AS observations,
       latest - lag(latest) OVER (PARTITION BY c.name ORDER BY due) AS rating_change
FROM calendar c
ASOF JOIN observed o ON o.name = c.name AND due >= start
