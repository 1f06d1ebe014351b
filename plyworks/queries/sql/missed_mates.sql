SELECT move.corpus_id, move.game_id, move.ply, move.side, move.san, move.fen_before,
       (100000 - sign * previous.eval_cp)::INT AS mate_in, sign * move.eval_cp AS view_after_cp,
       result = if(move.side = 'white', '1-0', '0-1') AS still_won
FROM (SELECT *, if(side = 'white', 1, -1)::BIGINT AS sign FROM game_plies) AS move
JOIN sound_plies AS previous
    ON previous.corpus_id = move.corpus_id AND previous.game_id = move.game_id AND previous.ply = move.ply::BIGINT - 1
WHERE sign * previous.eval_cp BETWEEN 99000 AND 100000 AND sign * move.eval_cp < 99000
