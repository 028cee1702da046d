SELECT 'openings' AS chart, regexp_replace(family, '[\[\].]', '', 'g') AS x, count(*)::DOUBLE AS y
FROM game_rows
WHERE family LIKE '%Sicilian%' AND x NOT LIKE '%-'
GROUP BY family
UNION ALL
SELECT 'years', year(joined)::VARCHAR, count(DISTINCT (username, joined))
FROM profile_rows
WHERE joined < TIMESTAMP '2015-09-12'
  AND username IN (SELECT w_name FROM game_rows JOIN players ON username = b_name)
GROUP BY 2
UNION ALL
SELECT 'results', coalesce(regexp_replace(w_result || '-' || b_result, '[\[\].]', '', 'g'), 'null'),
       count(*) / sum(count(*)) OVER ()
FROM game_rows
GROUP BY w_result, b_result
