WITH numbered AS (
    SELECT *, row_number() OVER (ORDER BY ply, eval_cp, clock_ms NULLS FIRST, fen_before, side) AS place
    FROM placed_plies WHERE fen_before IS NOT NULL AND eval_cp IS NOT NULL
), ordered AS (
    SELECT *, lag(eval_cp::BIGINT) OVER (PARTITION BY corpus_id, game_id ORDER BY place) AS eval_before,
           lag(clock_ms::BIGINT) OVER (PARTITION BY corpus_id, game_id, side ORDER BY place) AS clock_before
    FROM numbered
), moves AS (
    SELECT corpus_id, normalized_fen, greatest(0, if(side = 'white', 1, -1) * (eval_before - eval_cp)) AS loss,
           CASE WHEN clock_before IS NOT NULL THEN greatest(0, coalesce(clock_before - clock_ms, 0)) END AS think
    FROM ordered WHERE eval_before IS NOT NULL
)
SELECT corpus_id, normalized_fen, count(*) AS support, sum(loss)::DOUBLE / count(*) AS avg_centipawn_loss,
       avg((loss >= 300)::INT) AS blunder_probability,
       coalesce(sum(think)::DOUBLE / count(think), 0) AS avg_think_time_ms
FROM moves GROUP BY ALL
