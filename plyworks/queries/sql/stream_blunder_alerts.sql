SELECT DISTINCT move.corpus_id, move.game_id, move.ply, move.side, move.san,
       if(move.side = 'white', 1, -1) * (previous.eval_cp::BIGINT - move.eval_cp) AS cp_loss
FROM plies AS move
JOIN plies AS previous
    ON previous.corpus_id = move.corpus_id AND previous.game_id = move.game_id AND previous.ply = move.ply::BIGINT - 1
WHERE cp_loss >= 300
