WITH lines AS (
    SELECT corpus_id, game_id, list(ply ORDER BY ply) AS numbers, list(san ORDER BY ply) AS sans,
           count(*) AS ply_rows, count(fen_before) AS replayed_rows, count(eval_cp) AS eval_rows
    FROM (SELECT DISTINCT * FROM plies) GROUP BY corpus_id, game_id
), sound AS (
    SELECT * FROM (
        SELECT * FROM (SELECT DISTINCT * FROM games) QUALIFY count(*) OVER (PARTITION BY corpus_id, game_id) = 1
    ) LEFT JOIN lines USING (corpus_id, game_id)
    WHERE ply_count = coalesce(ply_rows, 0) AND (numbers IS NULL OR numbers = range(1, ply_rows + 1))
)
SELECT replace(replace(replace(url_encode(corpus_id), '%20', '+'), '%2A', '*'), '~', '%7E') || '/' || game_id
           AS merged_game_id,
       corpus_id AS source_corpus_id, game_id AS source_game_id, count(*) OVER alike AS copies, result,
       coalesce(ply_rows, 0) AS ply_rows, coalesce(replayed_rows, 0) AS replayed_rows,
       coalesce(eval_rows, 0) AS eval_rows
FROM sound
WINDOW alike AS (PARTITION BY sans, if(ply_count < 20, game_id, NULL))
QUALIFY row_number() OVER (alike ORDER BY sound.replayed_rows DESC, sound.eval_rows DESC, corpus_id, game_id) = 1
