WITH numbered AS (
    SELECT corpus_id, game_id, ply, material_signature,
           row_number() OVER (PARTITION BY corpus_id, game_id ORDER BY ply)
           - row_number() OVER (PARTITION BY corpus_id, game_id, material_signature ORDER BY ply) AS stay
    FROM sound_plies JOIN position_material USING (normalized_fen) WHERE is_endgame
), stays AS (
    SELECT material_signature AS from_signature, count(*) AS length,
           lead(material_signature, 1, 'end') OVER (PARTITION BY corpus_id, game_id ORDER BY min(ply)) AS to_signature
    FROM numbered GROUP BY corpus_id, game_id, material_signature, stay
)
SELECT from_signature, to_signature, count(*) AS transitions, avg(length) AS avg_stay_plies,
       count(*) / sum(count(*)) OVER (PARTITION BY from_signature) AS share
FROM stays GROUP BY from_signature, to_signature
