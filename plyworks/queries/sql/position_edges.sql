-- The moves of sound games as edges between positions, with the number of times each was played.
SELECT move.normalized_fen AS origin, reply.normalized_fen AS target, count(*) AS weight
FROM sound_plies AS move
JOIN sound_plies AS reply
    ON reply.corpus_id = move.corpus_id AND reply.game_id = move.game_id AND reply.ply = move.ply::BIGINT + 1
WHERE move.normalized_fen IS NOT NULL AND reply.normalized_fen IS NOT NULL
GROUP BY ALL
