WITH target AS (
    SELECT player_id, username, title, status, country, followers, is_streamer, joined
    FROM profile_rows
    WHERE player_id IS NOT NULL
    QUALIFY profile_seq = max(profile_seq) OVER (PARTITION BY player_id)
), source AS (
    SELECT player_id, username, title, status, country, followers, is_streamer, joined
    FROM profile_documents
    WHERE origin = 'line' AND bad_field IS NULL
    QUALIFY number = max(number) OVER (PARTITION BY player_id)
), changes AS (
    SELECT * FROM source EXCEPT SELECT * FROM target
)
SELECT *, if(player_id IN (SELECT player_id FROM target), 'updated', 'inserted') AS action
FROM changes
UNION ALL
SELECT *, 'unchanged' FROM target ANTI JOIN changes USING (player_id)
