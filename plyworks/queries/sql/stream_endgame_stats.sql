SELECT material_signature, count(*) AS frequency, count(*) FILTER (result = win) AS wins,
       count(*) FILTER (result NOT IN (win, loss)) AS draws, count(*) FILTER (result = loss) AS losses
FROM endgames_reached JOIN (SELECT DISTINCT corpus_id, game_id, result FROM games) USING (corpus_id, game_id)
GROUP BY ALL
