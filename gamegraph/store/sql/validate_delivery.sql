SELECT source, line_no,
       CASE WHEN blank THEN 'blank' WHEN is_object THEN 'field' ELSE 'malformed' END AS reason,
       CASE WHEN is_object THEN offender END AS bad_field
FROM (
    SELECT 'game_lines' AS source, line_no, blank, is_object, bad_field AS offender
    FROM delivered_games
    UNION ALL
    SELECT 'player_lines', number, blank, is_object, bad_field
    FROM profile_documents
    WHERE origin = 'line'
)
WHERE offender IS NOT NULL
