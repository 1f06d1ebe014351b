SELECT corpus_id,
       (SELECT count(*) FROM games WHERE games.corpus_id = known.corpus_id) AS game_rows,
       count(ply) AS ply_rows,
       count(fen_before) / nullif(count(ply), 0) AS replayed_share,
       count(eval_cp) / nullif(count(ply), 0) AS eval_share,
       count(clock_ms) / nullif(count(ply), 0) AS clock_share,
       count(DISTINCT game_id) FILTER (eval_cp IS NOT NULL) AS evaluated_games,
       count(fen_before) > 0 AS positions_ready,
       corpus_id IN (SELECT corpus_id FROM tricky_positions) AS tricky_ready
FROM (SELECT corpus_id FROM games UNION SELECT corpus_id FROM plies) AS known
LEFT JOIN plies USING (corpus_id)
GROUP BY known.corpus_id
