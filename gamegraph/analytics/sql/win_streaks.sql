WITH marked AS (
    SELECT name, game_seq, points = 1 AS won, row_number() OVER in_time AS position,
           count(*) FILTER (points < 1) OVER in_time AS setbacks
    FROM scored_sides
    JOIN first_copies USING (game_seq)
    WHERE ended_at IS NOT NULL
    WINDOW in_time AS (PARTITION BY name ORDER BY ended_at, game_seq)
), stretches AS (
    SELECT name, setbacks, count(*) AS played, count(*) FILTER (won) AS streak,
           arg_min(game_seq, position) FILTER (won) AS opener
    FROM marked
    GROUP BY ALL
)
SELECT name, sum(played)::BIGINT AS games, max(streak) AS longest_streak,
       first(opener ORDER BY streak DESC, setbacks) AS streak_start_seq,
       arg_max(streak, setbacks) AS current_streak
FROM stretches
GROUP BY name
