SELECT name, count(DISTINCT line_no) AS lines, min(line_no) AS first_line_no
FROM (SELECT line_no, unnest([w_name, b_name]) AS name FROM delivered_games WHERE bad_field IS NULL)
ANTI JOIN (
    SELECT username FROM players
    UNION
    SELECT username FROM profile_documents WHERE origin = 'line' AND bad_field IS NULL
) ON name = lower(username)
GROUP BY name
