-- Each fetch with whether it decodes and, for the entities that have them, its links.
SELECT *,
       coalesce(json_type(doc) = 'OBJECT' AND CASE entity
           WHEN 'group' THEN json_type(doc, '$.games') = 'ARRAY'
               AND fetch_id NOT IN (SELECT fetch_id FROM group_entries WHERE NOT valid)
           WHEN 'profile' THEN fetch_id IN (
               SELECT number FROM profile_documents WHERE origin = 'fetch' AND bad_field IS NULL)
           ELSE list_bool_and([
               json_type(member) = 'ARRAY' AND json_array_length(member) = len(
                   [1 FOR link IN json_extract(member, '$[*]')
                      IF json_type(link, link_path) = 'VARCHAR'])
               FOR member IN members])
       END, false) AS decodes,
       [link ->> link_path FOR link IN json_extract(members[1], '$[*]')] AS links
FROM (
    SELECT *, CASE entity WHEN 'player_tournaments' THEN '$."@id"' ELSE '$' END AS link_path,
           CASE WHEN entity IN ('titled', 'player_tournaments') THEN json_extract(doc, '$.*')
                WHEN entity = 'tournament' THEN [json_extract(doc, '$.rounds')]
                WHEN entity = 'round' THEN [json_extract(doc, '$.groups')]
           END AS members
    FROM fetch_documents
)
