WITH counted AS (
    SELECT true AS held, family, w_name, b_name, w_result, b_result FROM game_rows
    UNION ALL
    SELECT false, family, w_name, b_name, w_result, b_result
    FROM delivered_games
    WHERE bad_field IS NULL
)
SELECT report, subject, detail, count(*) FILTER (held) AS count_before, count(*) AS count_after
FROM (
    SELECT held, 'result' AS report, w_result AS subject, b_result AS detail FROM counted
    UNION ALL SELECT held, 'white', w_name, NULL FROM counted
    UNION ALL SELECT held, 'black', b_name, NULL FROM counted
    UNION ALL SELECT held, 'opening', family, NULL FROM counted WHERE family LIKE '%Sicilian%'
)
GROUP BY ALL
