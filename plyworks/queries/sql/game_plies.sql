-- The sound plies of games whose games rows all agree, each with that row.
SELECT * FROM sound_plies
JOIN (
    SELECT * FROM (SELECT DISTINCT * FROM games) QUALIFY count(*) OVER (PARTITION BY corpus_id, game_id) = 1
) USING (corpus_id, game_id)
