-- Each entity and key that the crawl asks for.
WITH seeds AS (
    SELECT 'player_tournaments' AS entity, lower(link) AS entity_key
    FROM answered_links
    WHERE title_rank IS NOT NULL
), events (entity, entity_key) AS (
    SELECT 'tournament', link FROM seeds JOIN answered_links USING (entity, entity_key)
), stages (entity, entity_key) AS (
    SELECT 'round', link FROM events JOIN answered_links USING (entity, entity_key)
), pools (entity, entity_key) AS (
    SELECT 'group', link FROM stages JOIN answered_links USING (entity, entity_key)
), people AS (
    SELECT 'profile', lower(unnest([white_username, black_username]))
    FROM pools
    JOIN answered_games ON group_url = entity_key
)
FROM seeds UNION FROM events UNION FROM stages UNION FROM pools UNION FROM people
