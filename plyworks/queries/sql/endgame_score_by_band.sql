SELECT material_signature, rating_band, count(*) AS frequency,
       avg(CASE WHEN result NOT IN ('1-0', '0-1') THEN 0.5 ELSE ((result = '1-0') = stronger_is_white)::INT END)
           AS avg_score,
       avg(entry_ply) AS avg_entry_ply
FROM (
    SELECT corpus_id, game_id, result, rating_band, material_signature, stronger_is_white, min(ply) AS entry_ply
    FROM game_plies JOIN position_material USING (normalized_fen) WHERE is_endgame GROUP BY ALL
)
GROUP BY ALL
