WITH shares AS (
    SELECT date_trunc('month', ended_at) AS start, family, count(*) AS games,
           count(*) / sum(count(*)) OVER (PARTITION BY start) AS share
    FROM game_rows
    WHERE ended_at IS NOT NULL AND family <> ''
    GROUP BY start, family
)
SELECT strftime(s.start, '%Y-%m') AS month,
       row_number() OVER (PARTITION BY s.start ORDER BY s.games DESC, s.family)::INTEGER AS place,
       s.family, s.games, s.share,
       CASE WHEN s.start - INTERVAL 1 MONTH IN (SELECT start FROM shares)
            THEN coalesce(earlier.share, 0) END AS previous_share
FROM shares s
LEFT JOIN shares earlier ON earlier.family = s.family AND earlier.start = s.start - INTERVAL 1 MONTH
QUALIFY place <= 10
