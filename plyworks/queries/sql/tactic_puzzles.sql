SELECT reply.normalized_fen, reply.san, count(DISTINCT (reply.corpus_id, reply.game_id)) AS game_count,
       max(sign * reply.eval_cp) AS best_view_cp
FROM (SELECT *, if(side = 'white', 1, -1)::BIGINT AS sign FROM sound_plies) AS reply
JOIN sound_plies AS blunder
    ON blunder.corpus_id = reply.corpus_id AND blunder.game_id = reply.game_id AND blunder.ply = reply.ply::BIGINT - 1
JOIN sound_plies AS calm
    ON calm.corpus_id = reply.corpus_id AND calm.game_id = reply.game_id AND calm.ply = reply.ply::BIGINT - 2
WHERE reply.normalized_fen IS NOT NULL AND calm.eval_cp BETWEEN -100 AND 100
  AND sign * blunder.eval_cp >= 300 AND sign * reply.eval_cp >= 300
GROUP BY ALL
