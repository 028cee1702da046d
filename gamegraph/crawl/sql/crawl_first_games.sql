SELECT crawl_pos, title, listed_username, tournament_url, group_url, white_username,
       black_username, pgn
FROM crawl_paths
WHERE crawl_pos <= 100
