SELECT number AS line_no, player_id, username, title, status, country, followers, is_streamer,
       joined
FROM profile_documents
WHERE origin = 'line' AND NOT blank
