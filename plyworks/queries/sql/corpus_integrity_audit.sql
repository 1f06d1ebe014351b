WITH lengths AS (
    SELECT corpus_id, game_id, list_sort(list(DISTINCT ply)) AS numbers FROM plies GROUP BY ALL
)
SELECT corpus_id, game_id, 'repeated_game' AS problem FROM (FROM games EXCEPT ALL SELECT DISTINCT * FROM games)
UNION SELECT corpus_id, game_id, 'repeated_ply' FROM (FROM plies EXCEPT ALL SELECT DISTINCT * FROM plies)
UNION SELECT corpus_id, game_id, 'conflicting_game' FROM (SELECT DISTINCT * FROM games)
      GROUP BY corpus_id, game_id HAVING count(*) > 1
UNION SELECT corpus_id, game_id, 'conflicting_ply' FROM (SELECT DISTINCT * FROM plies)
      GROUP BY corpus_id, game_id, ply HAVING count(*) > 1
UNION SELECT corpus_id, game_id, 'orphan_plies' FROM plies ANTI JOIN games USING (corpus_id, game_id)
UNION SELECT corpus_id, game_id, 'ply_count_mismatch' FROM games LEFT JOIN lengths USING (corpus_id, game_id)
      WHERE ply_count <> coalesce(len(numbers), 0)
UNION SELECT corpus_id, game_id, 'ply_gap' FROM lengths WHERE numbers <> generate_series(1, len(numbers))
UNION SELECT corpus_id, game_id, 'wrong_side' FROM plies WHERE side <> if(ply % 2 = 0, 'black', 'white')
UNION SELECT corpus_id, game_id, 'replay_stopped' FROM plies
      GROUP BY corpus_id, game_id HAVING bool_or(fen_before IS NULL) AND bool_or(fen_before IS NOT NULL)
