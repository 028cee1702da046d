-- Each game line with its fields and its first bad field.
SELECT line_no, landed_at AT TIME ZONE 'UTC' AS landed_at,
       coalesce(regexp_full_match(json_line, '[ \t\r\n]*'), true) AS blank,
       coalesce(json_type(doc) = 'OBJECT', false) AS is_object,
       doc ->> '$.white.username' AS white_username, doc ->> '$.white.result' AS w_result,
       doc ->> '$.black.username' AS black_username, doc ->> '$.black.result' AS b_result,
       doc ->> '$.eco' AS eco, doc ->> '$.pgn' AS pgn,
       lower(white_username) AS w_name, lower(black_username) AS b_name,
       regexp_extract(string_split(eco, '/')[-1], '^[^0-9]*') AS family,
       CASE WHEN json_type(doc, '$.white') IS DISTINCT FROM 'OBJECT' THEN 'white'
            WHEN json_type(doc, '$.white.username') IS DISTINCT FROM 'VARCHAR' THEN 'white.username'
            WHEN json_type(doc, '$.white.result') IS DISTINCT FROM 'VARCHAR' THEN 'white.result'
            WHEN json_type(doc, '$.black') IS DISTINCT FROM 'OBJECT' THEN 'black'
            WHEN json_type(doc, '$.black.username') IS DISTINCT FROM 'VARCHAR' THEN 'black.username'
            WHEN json_type(doc, '$.black.result') IS DISTINCT FROM 'VARCHAR' THEN 'black.result'
            WHEN json_type(doc, '$.eco') NOT IN ('VARCHAR', 'NULL') THEN 'eco'
            WHEN json_type(doc, '$.pgn') IS DISTINCT FROM 'VARCHAR' THEN 'pgn'
       END AS bad_field
FROM (SELECT *, try_cast(json_line AS JSON) AS doc FROM game_lines)
