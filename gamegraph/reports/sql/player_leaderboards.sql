SELECT board, row_number() OVER (PARTITION BY board ORDER BY amount DESC, id)::INTEGER AS place,
       id, amount
FROM (
    SELECT 'followers' AS board, username AS id, max(followers) AS amount FROM players GROUP BY 2
    UNION ALL
    SELECT side, name, count(*) FROM game_sides GROUP BY ALL
)
WHERE id IS NOT NULL AND amount IS NOT NULL
QUALIFY place <= 10
