-- Each profile answer.
SELECT entity_key AS name, fetch_id, player_id, username, title, status, country, followers,
       is_streamer, joined
FROM standing_answers
JOIN profile_documents ON origin = 'fetch' AND number = fetch_id
