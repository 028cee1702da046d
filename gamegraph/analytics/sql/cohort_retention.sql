WITH activity AS (
    SELECT DISTINCT name, date_trunc('month', ended_at)::TIMESTAMP AS month
    FROM game_sides
    WHERE name IS NOT NULL AND ended_at IS NOT NULL
), calendar AS (
    SELECT name, debut,
           unnest(generate_series(debut, (SELECT max(month) FROM activity), INTERVAL 1 MONTH))
               AS due
    FROM (SELECT name, min(month) AS debut FROM activity GROUP BY name)
)
SELECT strftime(debut, '%Y-%m') AS cohort, date_diff('month', debut, due)::INTEGER AS months_later,
       count(*) AS cohort_size, count(a.name) AS active, count(a.name) / count(*) AS retention
FROM calendar c
LEFT JOIN activity a ON a.name = c.name AND a.month = due
GROUP BY ALL
