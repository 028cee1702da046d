-- The entries of every group fetch's list of games.
WITH lists AS (
    SELECT fetch_id, entity_key, json_extract(doc, '$.games[*]') AS entries
    FROM fetch_documents
    WHERE entity = 'group'
)
SELECT fetch_id, entity_key AS group_url, list_pos::INTEGER AS list_pos,
       entry ->> '$.white.username' AS white_username, entry ->> '$.white.result' AS white_result,
       entry ->> '$.black.username' AS black_username, entry ->> '$.black.result' AS black_result,
       entry ->> '$.eco' AS eco, entry ->> '$.pgn' AS pgn,
       json_type(entry, ['$.white.username', '$.white.result', '$.black.username',
                         '$.black.result', '$.pgn']) IS NOT DISTINCT FROM repeat(['VARCHAR'], 5)
           AND coalesce(json_type(entry, '$.eco'), 'NULL') IN ('VARCHAR', 'NULL') AS valid
FROM (SELECT *, unnest(entries) AS entry, generate_subscripts(entries, 1) AS list_pos FROM lists)
