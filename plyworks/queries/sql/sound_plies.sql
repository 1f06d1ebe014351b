-- Plies with identical rows counted once, without the games that have different rows for one ply.
SELECT * FROM (SELECT DISTINCT * FROM placed_plies)
QUALIFY count(*) OVER (PARTITION BY corpus_id, game_id) = count(DISTINCT ply) OVER (PARTITION BY corpus_id, game_id)
