SELECT corpus_id, material_signature, count(*) AS frequency,
       avg((result = win)::INT) AS stronger_side_win_rate,
       avg((result NOT IN (win, loss))::INT) AS draw_rate,
       avg((result = loss)::INT) AS stronger_side_loss_rate
FROM endgames_reached JOIN games USING (corpus_id, game_id)
GROUP BY ALL
