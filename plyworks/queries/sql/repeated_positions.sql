WITH thirds AS (
    SELECT corpus_id, game_id, ply AS third_ply, normalized_fen,
           count(*) OVER (PARTITION BY corpus_id, game_id, normalized_fen) AS occurrences,
           max(ply::BIGINT) OVER (PARTITION BY corpus_id, game_id) - ply AS plies_after, result
    FROM game_plies
    QUALIFY row_number() OVER (PARTITION BY corpus_id, game_id, normalized_fen ORDER BY ply) = 3
)
SELECT * FROM thirds WHERE normalized_fen IS NOT NULL
QUALIFY third_ply = min(third_ply) OVER (PARTITION BY corpus_id, game_id)
