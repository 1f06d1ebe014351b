SELECT corpus_id, normalized_fen, count(*) AS reach_count,
       avg((result = '1-0')::INT) AS white_win_rate, avg((result = '0-1')::INT) AS black_win_rate,
       avg((result = '1/2-1/2')::INT) AS draw_rate
FROM (SELECT DISTINCT corpus_id, game_id, normalized_fen FROM placed_plies WHERE ply > 0 AND fen_before IS NOT NULL)
JOIN games USING (corpus_id, game_id)
GROUP BY ALL
