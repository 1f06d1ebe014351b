SELECT normalized_fen,
       (row_number() OVER (PARTITION BY normalized_fen ORDER BY elo_sum DESC, corpus_id, game_id))::INT AS place,
       corpus_id, game_id, elo_sum, first_ply, result, count(*) OVER (PARTITION BY normalized_fen) AS reach_count
FROM (
    SELECT normalized_fen, corpus_id, game_id, white_elo::BIGINT + black_elo AS elo_sum, result, min(ply) AS first_ply
    FROM game_plies WHERE normalized_fen IS NOT NULL AND white_elo IS NOT NULL AND black_elo IS NOT NULL GROUP BY ALL
)
QUALIFY place <= 5 AND reach_count >= 2
