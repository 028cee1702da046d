WITH counted AS (
    SELECT DISTINCT t.entity_key AS tournament_url, white_username, white_result, black_username,
           black_result, pgn,
           (CASE 'win' WHEN white_result THEN 1 WHEN black_result THEN 0 ELSE 0.5 END)::DOUBLE AS x
    FROM answered_links t
    JOIN answered_links r ON r.entity = 'round' AND r.entity_key = t.link
    JOIN answered_games ON group_url = r.link
    WHERE t.entity = 'tournament' AND lower(white_username) <> lower(black_username)
      AND NOT (white_result = 'win' AND black_result = 'win')
), sides AS (
    SELECT tournament_url, lower(unnest([white_username, black_username])) AS name,
           lower(unnest([black_username, white_username])) AS opponent, unnest([x, 1 - x]) AS got
    FROM counted
), totals AS (
    SELECT tournament_url, name AS opponent, sum(got) AS total FROM sides GROUP BY ALL
)
SELECT tournament_url, name, count(*) AS games, sum(got) AS points, sum(got * total) AS tiebreak,
       rank() OVER (PARTITION BY tournament_url
                    ORDER BY points DESC, tiebreak DESC)::INTEGER AS place
FROM sides
JOIN totals USING (tournament_url, opponent)
GROUP BY tournament_url, name
