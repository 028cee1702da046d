WITH debuts AS (
    SELECT username, min(crawl_pos) AS crawl_pos
    FROM (SELECT crawl_pos, unnest([white_username, black_username]) AS username FROM crawl_paths)
    WHERE lower(username) IN (SELECT name FROM answered_profiles)
    GROUP BY username
)
SELECT crawl_pos, white_username, white_result, black_username, black_result, eco, pgn,
       count(username)::INTEGER AS new_profiles
FROM crawl_paths
LEFT JOIN debuts USING (crawl_pos)
GROUP BY ALL
