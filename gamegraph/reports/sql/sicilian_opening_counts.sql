SELECT family AS eco, count(*) AS count FROM game_rows WHERE family LIKE '%Sicilian%' GROUP BY 1
