WITH leads AS (
    SELECT name, opponent, count(*) FILTER (points = 1) - count(*) FILTER (points = 0) AS margin
    FROM scored_sides
    GROUP BY ALL
    HAVING margin > 0
)
SELECT a.name AS player_a, b.name AS player_b, c.name AS player_c,
       a.margin AS margin_ab, b.margin AS margin_bc, c.margin AS margin_ca
FROM leads a
JOIN leads b ON b.name = a.opponent
JOIN leads c ON c.name = b.opponent AND c.opponent = a.name
WHERE a.name < b.name AND a.name < c.name
