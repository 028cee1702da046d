WITH fetched AS (
    SELECT entity, entity_key, bool_or(decodes IS TRUE) AS good FROM decoded_fetches GROUP BY ALL
), asked AS (
    SELECT *, true AS wanted FROM linked_keys
)
SELECT entity, count(wanted) AS linked, count(wanted) FILTER (good) AS answered,
       count(wanted) FILTER (NOT good) AS failed, count(wanted) FILTER (good IS NULL) AS untried,
       count(*) - count(wanted) AS stray
FROM asked
FULL JOIN fetched USING (entity, entity_key)
WHERE entity <> 'titled'
GROUP BY entity
