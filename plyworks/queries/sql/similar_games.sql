WITH sets AS (
    SELECT *, count(*) OVER (PARTITION BY corpus_id, game_id) AS size
    FROM (SELECT DISTINCT corpus_id, game_id, normalized_fen FROM sound_plies WHERE ply > 12 AND fen_before IS NOT NULL)
    QUALIFY size >= 20
)
SELECT a.corpus_id AS corpus_a, a.game_id AS game_a, b.corpus_id AS corpus_b, b.game_id AS game_b,
       count(*) / (min(a.size + b.size) - count(*)) AS similarity
FROM sets AS a JOIN sets AS b USING (normalized_fen)
WHERE [a.corpus_id, a.game_id] < [b.corpus_id, b.game_id]
GROUP BY ALL HAVING similarity >= 0.6
