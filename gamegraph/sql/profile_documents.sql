-- Each profile line and each profile payload, with its fields and its first bad field.
WITH texts AS (
    SELECT 'line' AS origin, line_no AS number, json_line AS text FROM player_lines
    UNION
    SELECT 'fetch', fetch_id, body FROM payloads WHERE entity = 'profile'
)
SELECT origin, number,
       coalesce(regexp_full_match(text, '[ \t\r\n]*'), true) AS blank,
       coalesce(json_type(doc) = 'OBJECT', false) AS is_object,
       CASE WHEN json_type(doc, '$.player_id') LIKE '%BIGINT'
            THEN try_cast(doc ->> '$.player_id' AS BIGINT) END AS player_id,
       doc ->> '$.username' AS username, doc ->> '$.title' AS title,
       doc ->> '$.status' AS status, doc ->> '$.country' AS country,
       CASE WHEN json_type(doc, '$.followers') LIKE '%BIGINT'
            THEN try_cast(doc ->> '$.followers' AS BIGINT) END AS followers,
       CASE WHEN json_type(doc, '$.is_streamer') = 'BOOLEAN'
            THEN (doc ->> '$.is_streamer') = 'true' END AS is_streamer,
       CASE WHEN json_type(doc, '$.joined') LIKE '%BIGINT'
            THEN make_timestamp(try_cast(doc ->> '$.joined' AS BIGINT) * 1000000) END AS joined,
       CASE WHEN player_id IS NULL THEN 'player_id'
            WHEN json_type(doc, '$.username') IS DISTINCT FROM 'VARCHAR' THEN 'username'
            WHEN json_type(doc, '$.title') NOT IN ('VARCHAR', 'NULL') THEN 'title'
            WHEN json_type(doc, '$.status') IS DISTINCT FROM 'VARCHAR' THEN 'status'
            WHEN json_type(doc, '$.country') IS DISTINCT FROM 'VARCHAR' THEN 'country'
            WHEN followers IS NULL THEN 'followers'
            WHEN is_streamer IS NULL THEN 'is_streamer'
            WHEN joined IS NULL THEN 'joined'
       END AS bad_field
FROM (SELECT *, try_cast(text AS JSON) AS doc FROM texts)
