SELECT move.corpus_id, move.game_id, move.ply, move.side,
       CASE WHEN move.eval_cp IS NOT NULL AND previous.eval_cp IS NOT NULL
            THEN greatest(0, if(move.side = 'white', 1, -1) * (previous.eval_cp::BIGINT - move.eval_cp)) END AS cp_loss,
       cp_loss >= 300 AS is_blunder,
       CASE WHEN move.clock_ms IS NOT NULL AND own.clock_ms IS NOT NULL
            THEN greatest(0, own.clock_ms::BIGINT - move.clock_ms) END AS think_ms
FROM sound_plies AS move
LEFT JOIN sound_plies AS previous
    ON previous.corpus_id = move.corpus_id AND previous.game_id = move.game_id AND previous.ply = move.ply::BIGINT - 1
LEFT JOIN sound_plies AS own
    ON own.corpus_id = move.corpus_id AND own.game_id = move.game_id AND own.ply = move.ply::BIGINT - 2
