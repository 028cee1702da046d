SELECT DISTINCT white_username, white_result, black_username, black_result, pgn
FROM group_entries
WHERE fetch_id IN (SELECT fetch_id FROM decoded_fetches WHERE decodes)
