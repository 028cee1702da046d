SELECT username AS id, max(followers) AS max_followers FROM players GROUP BY 1
