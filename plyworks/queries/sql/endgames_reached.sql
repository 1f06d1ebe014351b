-- Each game's distinct endgames, with the results that mean a win and a loss for the stronger colour.
SELECT DISTINCT corpus_id, game_id, material_signature,
       if(stronger_is_white, '1-0', '0-1') AS win, if(stronger_is_white, '0-1', '1-0') AS loss
FROM placed_plies JOIN position_material USING (normalized_fen)
WHERE is_endgame
