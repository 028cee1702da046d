WITH written_games AS (
    SELECT *, lower(white_username) AS w_name, lower(black_username) AS b_name,
           regexp_extract(string_split(eco, '/')[-1], '^[^0-9]*') AS family
    FROM crawl_paths
), written_profiles AS (
    SELECT *
    FROM answered_profiles
    WHERE name IN (SELECT unnest([w_name, b_name]) FROM written_games)
)
SELECT 'openings' AS chart, regexp_replace(family, '[\[\].]', '', 'g') AS x, count(*)::DOUBLE AS y
FROM written_games
WHERE family LIKE '%Sicilian%' AND x NOT LIKE '%-'
GROUP BY family
UNION ALL
SELECT 'years', year(joined)::VARCHAR, count(DISTINCT (username, joined))
FROM written_profiles
WHERE joined < TIMESTAMP '2015-09-12'
  AND username IN (SELECT w_name FROM written_games JOIN written_profiles ON username = b_name)
GROUP BY 2
UNION ALL
SELECT 'results', regexp_replace(white_result || '-' || black_result, '[\[\].]', '', 'g'),
       count(*) / sum(count(*)) OVER ()
FROM written_games
GROUP BY white_result, black_result
