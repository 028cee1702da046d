WITH counted AS (
    SELECT count(*) AS opponents FROM opponent_links GROUP BY name
), bands AS (
    SELECT 1::BIGINT << range AS opponents_from FROM range(40)
)
SELECT opponents_from, count(*) AS players, sum(opponents)::BIGINT AS links,
       sum(opponents) / sum(sum(opponents)) OVER () AS link_share
FROM counted
JOIN bands ON opponents >= opponents_from AND opponents < 2 * opponents_from
GROUP BY opponents_from
