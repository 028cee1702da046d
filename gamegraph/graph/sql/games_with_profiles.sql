SELECT game_seq, w.profile_seq AS w_profile_seq, b.profile_seq AS b_profile_seq,
       w_name AS w_id, w.title AS w_title, w.code AS w_country,
       b_name AS b_id, b.title AS b_title, b.code AS b_country, family AS eco
FROM game_rows
JOIN profile_rows w ON w.username = w_name
JOIN profile_rows b ON b.username = b_name
