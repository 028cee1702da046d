WITH closed AS (
    SELECT a.name, count(*) AS found
    FROM opponent_links a
    JOIN opponent_links b ON b.name = a.opponent AND b.name < b.opponent
    JOIN opponent_links c ON c.name = b.opponent AND c.opponent = a.name
    GROUP BY a.name
)
SELECT name, opponents, coalesce(found, 0) AS triangles,
       if(opponents > 1, triangles / (opponents * (opponents - 1) / 2), 0) AS clustering
FROM (SELECT name, count(*) AS opponents FROM opponent_links GROUP BY name)
LEFT JOIN closed USING (name)
