SELECT normalized_fen, san, count(*) AS game_count, count(*) FILTER (loss >= 300) AS blunder_count,
       avg(loss) AS avg_loss
FROM (
    SELECT corpus_id, game_id, normalized_fen, san, arg_min(cp_loss, ply) AS loss
    FROM sound_plies JOIN move_quality USING (corpus_id, game_id, ply)
    WHERE ply <= 20 AND normalized_fen IS NOT NULL AND cp_loss IS NOT NULL GROUP BY ALL
)
GROUP BY ALL HAVING blunder_count >= 2 AND blunder_count >= game_count / 2
