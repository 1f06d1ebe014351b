WITH RECURSIVE played AS (
    SELECT player, opponent, CASE result WHEN win THEN 1 WHEN loss THEN 0 ELSE 0.5 END::DOUBLE AS score
    FROM feed_seats WHERE is_latest AND result IN ('1-0', '0-1', '1/2-1/2')
), estimates AS (
    SELECT 0 AS updates, player, count(*) AS game_count, sum(score) AS points, 1::DOUBLE AS strength
    FROM played GROUP BY player
    UNION ALL
    SELECT own.updates + 1, own.player, own.game_count, own.points,
           (own.points + 0.5) / (1 / (own.strength + 1) + sum(1 / (own.strength + other.strength)))
    FROM played
    JOIN estimates AS own ON own.player = played.player
    JOIN estimates AS other ON other.player = played.opponent
    WHERE own.updates < 20
    GROUP BY own.updates, own.player, own.game_count, own.points, own.strength
)
SELECT * EXCLUDE (updates) FROM estimates WHERE updates = 20
