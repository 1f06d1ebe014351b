WITH moves AS (
    SELECT move.*, next.normalized_fen AS leads_to
    FROM sound_plies AS move LEFT JOIN sound_plies AS next
      ON (move.corpus_id, move.game_id, move.ply::BIGINT + 1) = (next.corpus_id, next.game_id, next.ply)
), known AS (
    SELECT leads_to, list(eval_cp ORDER BY eval_cp)[(count(*) + 1) // 2] AS value_cp, count(*) AS observations
    FROM moves WHERE eval_cp IS NOT NULL GROUP BY leads_to
)
SELECT corpus_id, game_id, ply, coalesce(moves.eval_cp, value_cp) AS eval_cp,
       CASE WHEN moves.eval_cp IS NOT NULL THEN 'own' WHEN value_cp IS NOT NULL THEN 'borrowed' ELSE 'none'
       END AS eval_source,
       if(eval_source = 'borrowed', observations, 0) AS support
FROM moves LEFT JOIN known USING (leads_to)
