SELECT corpus_id, game_id,
       first_value(corpus_id) OVER members AS first_corpus_id, first_value(game_id) OVER members AS first_game_id,
       count(*) OVER (PARTITION BY line) AS copies, len(line)::INT AS plies
FROM (SELECT corpus_id, game_id, list(san ORDER BY ply) AS line FROM sound_plies GROUP BY ALL HAVING count(*) >= 20)
WINDOW members AS (PARTITION BY line ORDER BY corpus_id, game_id)
QUALIFY copies >= 2
