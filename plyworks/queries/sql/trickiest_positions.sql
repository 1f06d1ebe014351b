SELECT corpus_id,
       (row_number() OVER (
           PARTITION BY corpus_id ORDER BY avg_centipawn_loss DESC, avg_think_time_ms DESC, normalized_fen
       ))::INT AS place,
       * EXCLUDE (corpus_id)
FROM (
    SELECT * FROM tricky_positions WHERE support >= 2
    QUALIFY avg_think_time_ms >= quantile_disc(avg_think_time_ms, 0.5) OVER (PARTITION BY corpus_id)
)
QUALIFY place <= 20
