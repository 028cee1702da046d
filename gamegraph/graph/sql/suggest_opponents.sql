WITH candidates AS (
    SELECT a.name, b.opponent AS candidate, count(*) AS shared
    FROM opponent_links a
    JOIN opponent_links b ON b.name = a.opponent AND b.opponent <> a.name
    WHERE b.name IN (SELECT name FROM opponent_links GROUP BY name HAVING count(*) <= 1000)
    GROUP BY ALL
)
SELECT c.name,
       row_number() OVER (PARTITION BY c.name ORDER BY shared DESC, candidate)::INTEGER AS place,
       candidate, shared
FROM candidates c
ANTI JOIN opponent_links met ON met.name = c.name AND met.opponent = candidate
QUALIFY place <= 5
