-- Each fetch once, with its body as JSON if it is that.
SELECT * REPLACE (fetched_at AT TIME ZONE 'UTC' AS fetched_at), try_cast(body AS JSON) AS doc
FROM (SELECT DISTINCT * FROM payloads)
