WITH clamped AS (
    SELECT corpus_id, game_id, ply, side, least(1000, greatest(-1000, eval_cp)) AS cp
    FROM sound_plies WHERE eval_cp IS NOT NULL
), losses AS (
    SELECT move.*, greatest(0, if(move.side = 'white', 1, -1) * (previous.cp - move.cp)) AS loss
    FROM clamped AS move JOIN clamped AS previous
        ON previous.corpus_id = move.corpus_id AND previous.game_id = move.game_id
        AND previous.ply = move.ply::BIGINT - 1
)
SELECT corpus_id, game_id, side, count(*) AS moves, avg(loss) AS avg_loss, count(*) FILTER (loss >= 300) AS blunders,
       max(loss) AS worst_loss, first(ply ORDER BY loss DESC, ply) AS worst_ply
FROM losses GROUP BY ALL
