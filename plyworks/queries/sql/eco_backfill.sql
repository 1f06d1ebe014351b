WITH book AS (
    SELECT * FROM game_plies WHERE ply BETWEEN 2 AND 13 AND normalized_fen IS NOT NULL
), proposals AS (
    SELECT normalized_fen, eco, count(DISTINCT (corpus_id, game_id)) AS votes
    FROM book WHERE eco NOT IN ('', '?') GROUP BY normalized_fen, eco
    QUALIFY row_number() OVER (PARTITION BY normalized_fen ORDER BY votes DESC, eco) = 1
), deepest AS (
    SELECT corpus_id, game_id, proposals.eco, ply AS matched_ply, votes FROM book JOIN proposals USING (normalized_fen)
    QUALIFY ply = max(ply) OVER (PARTITION BY corpus_id, game_id)
)
SELECT * FROM (SELECT DISTINCT corpus_id, game_id FROM game_plies WHERE eco IN ('', '?'))
LEFT JOIN deepest USING (corpus_id, game_id)
