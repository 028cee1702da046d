-- The latest decoding fetch of each key, and all decoding pages of the titles.
SELECT *
FROM decoded_fetches
WHERE decodes
QUALIFY entity = 'titled' OR fetch_id = max(fetch_id) OVER (PARTITION BY entity, entity_key)
